"""Removing the lines that a site repeats on many of its pages, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    pmod,
    split,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from curbcast.llm.frames import text_or_empty
from curbcast.llm.markup import trimmed
from curbcast.operators.lookup import BROADCAST_THRESHOLD_BYTES, lookup_join
from curbcast.session import working_name

MAX_PAGE_SHARE = 0.1
# On a site of a few pages every line has a high share, so a line must also recur to count as boilerplate.
MIN_PAGES = 3
# A site's boilerplate is filed in so many lists by hash, so that a line is compared with only one of them.
BUCKETS_PER_HOST = 64


def drop_boilerplate_lines(
    pages: DataFrame,
    key: str = "page_id",
    host: str = "host",
    text: str = "text",
    max_page_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Takes from each text the lines found on over `max_page_share` of its host's pages, and on `min_pages` or more.

    Adds `n_lines` and `n_dropped_lines`. Lines are compared without the blanks around them and count once for
    a page; a share equal to the limit stays. Blank lines and the order are kept, and so is every row. A repeated
    row counts as another page. A null text stays null, has no lines and counts as a page. Pages with a null host
    belong to no site and lose nothing.

    Only hashes of lines are counted, in each task first. A host has fewer boilerplate lines than its mean lines
    per page divided by the share, however many pages it has, so they travel to its pages as one value. If they
    exceed `broadcast_bytes` for all hosts together, each host's pages are spread over the tasks by their key.
    """
    site, known, lines, kept = map(working_name, ("site", "known", "lines", "kept"))
    hosted = pages.select(
        col(host).alias("host"), text_or_empty(text).alias("text")
    ).filter(col("host").isNotNull())
    boilerplate = _find_boilerplate_by_host(
        hosted, max_page_share, min_pages, broadcast_bytes
    ).toDF(site, known)

    def is_content(line: Column) -> Column:
        hashed = _line_hash(line)
        listed = array_contains(
            try_element_at(col(known), _line_bucket(hashed)), hashed
        )
        return ~coalesce(listed, lit(False))

    line_count = coalesce(array_size(lines), lit(0))
    return (
        lookup_join(
            pages.withColumn(site, col(host)),
            boilerplate,
            [site],
            "left",
            broadcast_bytes,
            [key],
        )
        .withColumn(lines, split(col(text).cast("string"), "\n"))
        .withColumn(kept, F.filter(lines, is_content))
        .withColumns(
            {
                text: array_join(kept, "\n"),
                "n_lines": line_count,
                "n_dropped_lines": line_count - coalesce(array_size(kept), lit(0)),
            }
        )
        .drop(site, known, lines, kept)
    )


def _find_boilerplate_by_host(
    pages: DataFrame, max_page_share: float, min_pages: int, broadcast_bytes: int
) -> DataFrame:
    """Each host that has boilerplate, with a map from list number to the hashes of those lines."""
    hashes = array_except(
        transform(split("text", "\n"), _line_hash), array(_line_hash(lit("")))
    )
    recurring = (
        pages.select("host", explode(hashes).alias("line"))
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    totals = pages.groupBy("host").agg(count("*").alias("host_pages"))
    return (
        lookup_join(recurring, totals, ["host"], broadcast_bytes=broadcast_bytes)
        .filter(col("pages") / col("host_pages") > max_page_share)
        .groupBy("host", _line_bucket(col("line")).alias("list"))
        .agg(collect_list("line").alias("lines"))
        .groupBy("host")
        .agg(map_from_entries(collect_list(struct("list", "lines"))))
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(trimmed(line))


def _line_bucket(line_hash: Column) -> Column:
    return pmod(line_hash, lit(BUCKETS_PER_HOST))
