"""Arithmetic helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    expr,
    lit,
    try_divide,
    when,
    zip_with,
)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, amount)), lit(0))


def sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def ceil_with_tolerance(value: Column) -> Column:
    """Return the ceiling, rounding first so that floating-point error can't push 12.0 up to 13."""
    return ceil(F.round(value, 6))


def vector_literal(values: Iterable[float]) -> Column:
    """Build an array<double> literal in a single JVM call."""
    return expr(
        f"CAST(array({', '.join(f'{float(value)!r}D' for value in values)}) AS ARRAY<DOUBLE>)"
    )


def dot_product(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
