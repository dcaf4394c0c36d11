"""Ridge-penalised Poisson and logistic regression, fitted with Newton's method.

Each Newton step is one pass over the examples that aggregates the gradient and Hessian for a whole grid of
penalties, and convergence takes about ten steps. MLlib fits one penalty at a time and cannot penalise an intercept.
For one-hot features the Hessian is kept sparse, which supports high-cardinality categorical features.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from curbcast.functions.dates import TEST, TRAIN, VALIDATION
from curbcast.functions.numeric import dot_product, vector_literal
from curbcast.operators.passes import (
    SparseCells,
    as_matrix,
    repartition_and_materialize,
    sum_sparse_over_batches,
    sum_over_batches,
)

MAX_ITERATIONS = 200
STEP_TOLERANCE = 1e-6
RESIDUAL_TOLERANCE = 1e-12


class Family(NamedTuple):
    """An exponential family. The loss of one example is `cumulant(predictor) - label * predictor`."""

    cumulant: Callable
    mean: Callable
    variance: Callable
    link: Callable


POISSON = Family(cumulant=np.exp, mean=np.exp, variance=lambda mean: mean, link=np.log)
LOGISTIC = Family(
    cumulant=lambda predictor: np.logaddexp(0, predictor),
    mean=lambda predictor: np.exp(-np.logaddexp(0, -predictor)),
    variance=lambda mean: mean * (1 - mean),
    link=lambda mean: np.log(mean / (1 - mean)),
)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. `objective` is the final penalised loss."""

    intercept: float
    coefficients: list[float]
    objective: float

    def predictor(self, features: Column | str) -> Column:
        return self.intercept + dot_product(features, vector_literal(self.coefficients))


def fit_linear_models(
    examples: DataFrame,
    feature_count: int,
    family: Family,
    penalties: Sequence[float],
    penalise_intercept: bool = False,
) -> list[LinearModel]:
    """Fit one model per penalty, minimising the weighted loss plus penalty / 2 times the sum of squared coefficients.

    `examples` has the columns `features` (array<double>), `label` and `weight`. Sparse input stores the same number
    of feature values in every row, with their indices in `positions`. A logistic label may be a proportion.
    Returns an empty list for degenerate input: no rows, all-zero counts, or a single class.
    """
    row_count, mean_label = examples.selectExpr(
        "count(*)", "try_divide(sum(weight * label), sum(weight))"
    ).first()
    if mean_label is None or family.variance(mean_label) <= 0:
        return []
    is_sparse = "positions" in examples.columns
    columns = [
        "features",
        "double(label) AS label",
        "double(weight) AS weight",
        *(["positions"] if is_sparse else []),
    ]
    examples = repartition_and_materialize(examples.selectExpr(*columns), row_count)

    compute_derivatives = partial(
        _aggregate_sparse_derivatives if is_sparse else _aggregate_dense_derivatives,
        examples,
        family,
    )
    ridges = np.outer(penalties, [penalise_intercept] + [True] * feature_count)
    optima, objectives = _minimise(compute_derivatives, ridges, family.link(mean_label))
    fits = zip(optima.tolist(), objectives.tolist(), strict=True)
    return [
        LinearModel(intercept, coefficients, objective)
        for (intercept, *coefficients), objective in fits
    ]


def evaluate_poisson_per_series(
    daily_df: DataFrame, keys: Sequence[str], alphas: Sequence[float]
) -> DataFrame:
    """Fit a Poisson model per daily series and alpha on the training split, and return the validation and test MAE.

    `daily_df` has the key columns, `split_name`, unscaled `features` and `label`. A series has at most one row per
    day, so each is fitted in a single task. Series with no non-zero training label or no validation rows are skipped.
    """

    def fit_series(series_pdf: pd.DataFrame) -> pd.DataFrame:
        is_train, is_validation, is_test = (
            (series_pdf["split_name"] == name).to_numpy()
            for name in (TRAIN, VALIDATION, TEST)
        )
        label = series_pdf["label"].to_numpy(float)
        if not label[is_train].any() or not is_validation.any():
            return pd.DataFrame()
        raw_features = np.stack(series_pdf["features"])
        scale = np.where(
            np.ptp(raw_features[is_train], axis=0) > 0,
            raw_features[is_train].std(axis=0),
            1,
        )
        features = (raw_features - raw_features[is_train].mean(axis=0)) / scale
        compute_sums = partial(
            _dense_derivative_sums,
            POISSON,
            features[is_train],
            label[is_train],
            np.ones(is_train.sum()),
        )
        optima, _ = _minimise(
            lambda trials: map(_Derivatives.of_dense_sums, map(compute_sums, trials)),
            ridges=np.outer(alphas, [0] + [is_train.sum()] * raw_features.shape[1]),
            intercept=np.log(label[is_train].mean()),
        )
        abs_errors = np.abs(
            np.exp(optima[:, 0] + features @ optima[:, 1:].T) - label[:, None]
        )
        return pd.DataFrame(
            {
                **{key: series_pdf[key].iloc[0] for key in keys},
                "alpha": alphas,
                "train_days": is_train.sum(),
                "validation_mae": abs_errors[is_validation].mean(axis=0),
                "test_mae": abs_errors[is_test].mean(axis=0) if is_test.any() else None,
            }
        )

    key_fields = ", ".join(
        f"{key} {daily_df.schema[key].dataType.simpleString()}" for key in keys
    )
    schema = f"{key_fields}, alpha double, train_days bigint, validation_mae double, test_mae double"
    return (
        daily_df.select(*keys, "split_name", "features", "label")
        .groupBy(*keys)
        .applyInPandas(fit_series, schema)
    )


class _Derivatives(NamedTuple):
    """The unpenalised loss and its derivatives at a trial parameter vector (intercept first).

    `solve(ridge, b)` solves (Hessian + diag(ridge)) x = b for x.
    """

    loss: float
    gradient: np.ndarray
    solve: Callable[[np.ndarray, np.ndarray], np.ndarray]

    @classmethod
    def of_dense_sums(cls, sums: np.ndarray) -> "_Derivatives":
        return cls(
            sums[0, 0],
            sums[1],
            lambda ridge, target: np.linalg.solve(sums[2:] + np.diag(ridge), target),
        )


def _loss_and_derivatives(
    family: Family, predictor: np.ndarray, label: np.ndarray, weight: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted loss and its per-row first and second derivatives with respect to the linear predictor."""
    mean = family.mean(predictor)
    loss = weight @ (family.cumulant(predictor) - label * predictor)
    return loss, weight * (mean - label), weight * family.variance(mean)


def _dense_derivative_sums(
    family: Family,
    features: np.ndarray,
    label: np.ndarray,
    weight: np.ndarray,
    trial: np.ndarray,
) -> np.ndarray:
    """Return a matrix with the loss in row 0, the gradient in row 1 and the Hessian in the remaining rows."""
    design = np.column_stack([np.ones(len(features)), features])
    with np.errstate(over="ignore", invalid="ignore"):
        loss, first_derivs, second_derivs = _loss_and_derivatives(
            family, design @ trial, label, weight
        )
        return np.vstack(
            [
                np.full(len(trial), loss),
                first_derivs @ design,
                (design.T * second_derivs) @ design,
            ]
        )


def _aggregate_dense_derivatives(
    examples: DataFrame, family: Family, trials: np.ndarray
) -> Iterable[_Derivatives]:
    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        arrays = (
            as_matrix(batch["features"]),
            batch["label"].to_numpy(),
            batch["weight"].to_numpy(),
        )
        return np.array(
            [_dense_derivative_sums(family, *arrays, trial) for trial in trials]
        )

    num_models, num_params = trials.shape
    return map(
        _Derivatives.of_dense_sums,
        sum_over_batches(
            examples, compute_batch_sums, (num_models, 2 + num_params, num_params)
        ),
    )


def _sparse_derivative_sums(
    family: Family, trial: np.ndarray, batch: pa.RecordBatch
) -> SparseCells:
    """Return the batch's contributions to the `_dense_derivative_sums` matrix as flat indices and values.

    The cost scales with the number of stored entries per row, not with the total number of features.
    """
    num_params = len(trial)
    values = np.column_stack([np.ones(batch.num_rows), as_matrix(batch["features"])])
    positions = np.column_stack(
        [np.zeros(batch.num_rows, np.int64), as_matrix(batch["positions"]) + 1]
    )
    predictor = (values * trial[positions]).sum(axis=1)
    loss, first_derivs, second_derivs = _loss_and_derivatives(
        family, predictor, batch["label"].to_numpy(), batch["weight"].to_numpy()
    )
    hessian_indices = (2 + positions[:, :, None]) * num_params + positions[:, None, :]
    hessian_terms = (second_derivs[:, None] * values)[:, :, None] * values[:, None, :]
    indices = [0, num_params + positions, hessian_indices]
    terms = [loss, first_derivs[:, None] * values, hessian_terms]
    return np.concatenate(indices, axis=None), np.concatenate(terms, axis=None)


def _aggregate_sparse_derivatives(
    examples: DataFrame, family: Family, trials: np.ndarray
) -> Iterator[_Derivatives]:
    for trial in trials:
        indices, sums = sum_sparse_over_batches(
            examples, partial(_sparse_derivative_sums, family, trial)
        )
        rows, columns = np.divmod(indices, len(trial))
        gradient = np.bincount(columns[rows == 1], sums[rows == 1], len(trial))
        hessian = rows[rows > 1] - 2, columns[rows > 1], sums[rows > 1]
        yield _Derivatives(
            sums[0], gradient, partial(_solve_conjugate_gradient, *hessian)
        )


def _solve_conjugate_gradient(
    rows: np.ndarray,
    columns: np.ndarray,
    entries: np.ndarray,
    ridge: np.ndarray,
    target: np.ndarray,
) -> np.ndarray:
    """Solve a sparse positive definite system by conjugate gradient with a Jacobi (diagonal) preconditioner."""
    diagonal = ridge + np.bincount(rows, entries * (rows == columns), len(target))
    solution, residual = np.zeros(len(target)), target
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > RESIDUAL_TOLERANCE**2 * initial_error:
        matvec = ridge * direction + np.bincount(
            rows, entries * direction[columns], len(target)
        )
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _minimise(
    compute_derivatives: Callable[[np.ndarray], Iterable[_Derivatives]],
    ridges: np.ndarray,
    intercept: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Newton's method for all rows of `ridges` together and return their optima and objective values.

    A step is halved if it increases the objective or makes it non-finite.
    """
    num_models, num_params = ridges.shape
    params = np.zeros((num_models, num_params))
    steps = np.zeros((num_models, num_params))
    params[:, 0] = intercept
    best_objectives = np.full(num_models, np.inf)
    unconverged = set(range(num_models))
    for _ in range(MAX_ITERATIONS):
        pending = sorted(unconverged)
        trials = (params + steps)[pending]
        for model, trial, derivatives in zip(
            pending, trials, compute_derivatives(trials), strict=True
        ):
            objective = derivatives.loss + ridges[model] @ trial**2 / 2
            tolerance = 1e-13 * abs(objective)
            if (
                not np.isfinite(objective)
                or objective > best_objectives[model] + tolerance
            ):
                steps[model] /= 2
                expected_decrease = np.inf
            else:
                gradient = derivatives.gradient + ridges[model] * trial
                params[model], best_objectives[model], steps[model] = (
                    trial,
                    objective,
                    -derivatives.solve(ridges[model], gradient),
                )
                expected_decrease = -gradient @ steps[model]
            if (
                np.abs(steps[model]).max() < STEP_TOLERANCE
                or expected_decrease < tolerance / 100
            ):
                unconverged.remove(model)
        if not unconverged:
            return params + steps, best_objectives
    raise ArithmeticError(f"The fit did not converge in {MAX_ITERATIONS} Newton steps")
