"""Error metrics for count forecasts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)

# Predictions are clipped to this lower bound to keep the Poisson deviance finite.
PREDICTION_FLOOR = 1e-8

ERROR_METRICS = ("mae", "rmse", "r2", "poisson_deviance")


def error_metrics(label_col: str, prediction_col: str) -> list[Column]:
    """Return aggregate expressions that compute `mae`, `rmse`, `r2` and `poisson_deviance` in a single pass.

    R-squared is null for a single row. If all labels are equal, it is 1 for a perfect forecast and 0 otherwise.
    """
    y = col(label_col).cast("double")
    y_pred = greatest(prediction_col, lit(PREDICTION_FLOOR))
    mean_squared_error = avg((y - y_pred) * (y - y_pred))
    r2 = when(F.min(y) < F.max(y), 1 - try_divide(mean_squared_error, var_pop(y))).when(
        count(y) > 1, (mean_squared_error == 0).cast("double")
    )
    deviance = 2 * (when(y > 0, y * log(y / y_pred)).otherwise(0.0) - y + y_pred)
    return [
        avg(F.abs(y - y_pred)).alias("mae"),
        sqrt(mean_squared_error).alias("rmse"),
        r2.alias("r2"),
        avg(deviance).alias("poisson_deviance"),
    ]
