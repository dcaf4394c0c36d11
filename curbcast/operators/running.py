"""Running totals and exact quantiles over groups of any size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from curbcast.session import materialize

# Up to this many rows, sorting in a single task is faster than bucketing the values into ranges.
MAX_UNCUT_ROWS = 250_000
RANGES_PER_PARTITION = 4


def with_running_totals(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add `running_<col>` (cumulative sum ordered by `value`) and `total_<col>` (group total) for each sum column.

    A window partitioned by the keys sorts each group in a single task, so it is used only if the row count is
    small. Otherwise the values are bucketed into ranges of roughly equal size, regardless of group skew. Each
    range computes its own cumulative sum, offset by the subtotals of the preceding ranges.

    The `value` column must be numeric, non-null and unique within each group: aggregate duplicate values first.
    """
    frame = materialize(frame)
    sort_order = desc if descending else asc
    num_ranges = _choose_range_count(frame)
    if num_ranges <= 1:
        return frame.withColumns(
            window_totals(
                Window.partitionBy(*keys).orderBy(sort_order(value)), sum_cols
            )
        )

    discretizer = QuantileDiscretizer(
        inputCol=value,
        outputCol="_range",
        numBuckets=num_ranges,
        relativeError=0.25 / num_ranges,
    )
    # A struct join key makes the join null-safe and lets the join and the window share a shuffle.
    bucketed_df = (
        discretizer.fit(frame)
        .transform(frame)
        .withColumn("_stretch", struct(*keys, col("_range").cast("int")))
    )
    group_window = Window.partitionBy(*keys).orderBy(sort_order("_range"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed_df.groupBy(*keys, "_range", "_stretch")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "_stretch",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_before_{name}"
                )
                for name in sum_cols
            ),
            *(
                F.sum(name).over(_unbounded_window(group_window)).alias(f"total_{name}")
                for name in sum_cols
            ),
        )
    )
    bucket_window = _cumulative_window(
        Window.partitionBy("_stretch", *keys).orderBy(sort_order(value))
    )
    return bucketed_df.join(offsets, "_stretch").select(
        *frame.columns,
        *(
            (col(f"_before_{name}") + F.sum(name).over(bucket_window)).alias(
                f"running_{name}"
            )
            for name in sum_cols
        ),
        *(f"total_{name}" for name in sum_cols),
    )


def window_totals(window: WindowSpec, sum_cols: Sequence[str]) -> dict[str, Column]:
    """Build the `with_running_totals` columns from a single ordered window. Use only for groups of bounded size."""
    return {
        **{
            f"running_{name}": F.sum(name).over(_cumulative_window(window))
            for name in sum_cols
        },
        **{
            f"total_{name}": F.sum(name).over(_unbounded_window(window))
            for name in sum_cols
        },
    }


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _choose_range_count(frame: DataFrame) -> int:
    """Return 1 for a small DataFrame, otherwise enough ranges to balance the shuffle partitions."""
    if frame.count() <= MAX_UNCUT_ROWS:
        return 1
    spark = frame.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        frame.rdd.getNumPartitions(),
    )
    return RANGES_PER_PARTITION * num_partitions


class Levels(NamedTuple):
    """Evenly spaced quantile levels `(first + stride * step) / scale`, stored as integers to avoid rounding error."""

    first: int
    stride: int
    scale: int
    steps: int

    @classmethod
    def from_percent(cls, lowest: int, highest: int, steps: int) -> "Levels":
        return cls(
            first=lowest * (steps - 1),
            stride=highest - lowest,
            scale=100 * (steps - 1),
            steps=steps,
        )

    def values(self) -> list[float]:
        return [
            (self.first + self.stride * step) / self.scale for step in range(self.steps)
        ]


MEDIAN = Levels(first=1, stride=1, scale=2, steps=1)


def quantiles_from_ranks(
    ranked_df: DataFrame, keys: Sequence[str], levels: Levels
) -> DataFrame:
    """Compute linearly interpolated quantiles, returning one row per group and `step`.

    `ranked_df` has one row per distinct `value`, with its count (`rows`), the count of smaller values
    (`rows_below`) and the group size (`total_rows`). Each row independently determines which levels fall on or
    next to it, so no join is needed. The output has the `quantile` and its two neighbouring input rows, as the
    structs `lower` and `upper`.
    """
    last_position = col("total_rows") - 1
    lower_bound = (col("rows_below") - 1) * levels.scale
    upper_bound = (col("rows_below") + col("rows")) * levels.scale

    def position_to_step(scaled_position: Column) -> Column:
        step = (
            scaled_position / greatest(last_position, lit(1)) - levels.first
        ) / levels.stride
        return least(greatest(step, lit(0)), lit(levels.steps - 1))

    candidate_steps = sequence(
        floor(position_to_step(lower_bound)).cast("int"),
        ceil(position_to_step(upper_bound)).cast("int"),
    )
    position = (levels.first + levels.stride * col("step")) * last_position
    row_struct = struct(
        "value", *(name for name in ranked_df.columns if name not in (*keys, "value"))
    )
    return (
        ranked_df.withColumn("step", explode(candidate_steps))
        .filter((position > lower_bound) & (position < upper_bound))
        .groupBy(
            *keys, "step", (position % levels.scale / levels.scale).alias("fraction")
        )
        .agg(F.min(row_struct).alias("lower"), F.max(row_struct).alias("upper"))
        .withColumn(
            "quantile", expr("lower.value + fraction * (upper.value - lower.value)")
        )
        .drop("fraction")
    )


def exact_quantiles(
    frame: DataFrame, keys: Sequence[str], value: str, levels: Levels
) -> DataFrame:
    """Compute exact quantiles of non-null values. Unlike `percentile`, this never holds a large group in one task."""
    value_counts = (
        frame.filter(col(value).isNotNull())
        .groupBy(*keys, col(value).alias("value"))
        .agg(count("*").alias("rows"))
    )
    ranked_df = with_running_totals(value_counts, keys, "value", ["rows"])
    ranked_df = ranked_df.withColumn("rows_below", col("running_rows") - col("rows"))
    return quantiles_from_ranks(ranked_df, keys, levels).select(
        *keys, "step", "quantile"
    )
