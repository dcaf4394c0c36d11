"""Standardising feature vectors by mean and population standard deviation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, posexplode, stddev_pop, when


@dataclass(frozen=True)
class Scaler:
    """One centre and one spread per feature. It is empty if it was fitted on no rows."""

    centers: list[float]
    spreads: list[float]

    def standardise(self, vector: str) -> Column:
        """The scaled array, written out term by term so that it is compiled instead of interpreted."""
        scaling = enumerate(zip(self.centers, self.spreads, strict=True))
        terms = (
            f"({vector}[{at}] - double('{center}')) / double('{spread}')"
            for at, (center, spread) in scaling
        )
        return expr(f"CAST(array({', '.join(terms)}) AS ARRAY<DOUBLE>)")


def fit_scaler(frame: DataFrame, vector: str) -> Scaler:
    """Learn the scaling of an array<double> column. A constant feature gets spread 1 and so scales to exactly 0."""
    # Comparing the extremes finds constants reliably; their computed deviation can be a hair above 0.
    varies = F.min("value") < F.max("value")
    statistics = (
        frame.select(posexplode(vector).alias("position", "value"))
        .groupBy("position")
        .agg(
            when(varies, avg("value")).otherwise(F.min("value")).alias("center"),
            when(varies, stddev_pop("value")).otherwise(1.0).alias("spread"),
        )
    )
    features = sorted(statistics.collect())
    return Scaler(
        [feature.center for feature in features],
        [feature.spread for feature in features],
    )
