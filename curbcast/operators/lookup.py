"""Skew-resistant joins between a large table with hot keys and a lookup table with one row per key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from curbcast.session import materialize, working_name

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, materialized and sized once for reuse across joins."""

    frame: DataFrame
    rows: int
    is_small: bool

    @classmethod
    def of(
        cls, df: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
    ) -> "Lookup":
        materialized_df = materialize(df)
        row_count, size_bytes = materialized_df.select(
            count("*"), F.sum(octet_length(to_json(struct("*"))))
        ).first()
        return cls(materialized_df, row_count, (size_bytes or 0) <= broadcast_bytes)

    def derive(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Return a transformed lookup that reuses the existing size estimate.

        The transformation should add little or no data, such as a filter or one extra numeric column.
        """
        return replace(self, frame=transform(self.frame))

    def join_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Inner or left join `df` to the lookup without shuffling all rows of a hot key to a single task.

        A small lookup is broadcast, which avoids shuffling `df`. A larger one uses `salted_join`.
        """
        if self.is_small:
            return df.join(broadcast(self.frame), list(keys), how)
        return salted_join(df, self.frame, keys, how, spread_by)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join to a lookup table that is used only once. See `Lookup.join_to`."""
    return Lookup.of(lookup_df, broadcast_bytes).join_to(df, keys, how, spread_by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join on salted keys, distributing the rows of each key across all tasks.

    The salt is a hash of the `spread_by` columns (all columns by default). Each lookup row is replicated only for
    the salts its key occurs with, so a rare key costs no more than in a plain join. For streaming input the salts
    are not known in advance, so lookup rows are replicated for every salt.
    """
    salt_col = working_name("salt")
    num_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = df.withColumn(
        salt_col, pmod(xxhash64(*(spread_by or df.columns)), lit(num_salts))
    )
    if df.isStreaming:
        replicated_df = lookup_df.withColumn(
            salt_col, explode(sequence(lit(0), lit(num_salts - 1)))
        )
    else:
        replicated_df = (
            salted_df.select(*keys, salt_col).distinct().join(lookup_df, list(keys))
        )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)
