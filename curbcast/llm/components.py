"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from curbcast.operators.lookup import salted_join
from curbcast.session import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    Each edge points from `node` to a smaller node, `lower`. In-degree may be arbitrarily high, but a node's
    outgoing edges are processed in a single task, so out-degree should be low, as in a union of spanning forests.
    The edge count never grows, and each iteration is checkpointed. A path graph converges in O(log n) iterations.
    """
    edges_df = materialize(edges_df.select("node", "lower").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("lower", "root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's `lower` endpoint with that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours_df = (
        edges_df.groupBy("node").agg(F.min("lower")).toDF("lower", "onward")
    )
    return salted_join(edges_df, min_neighbours_df, ["lower"], "left").select(
        "node", coalesce("onward", "lower").alias("lower")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    min_neighbour = F.min("lower").over(Window.partitionBy("node"))
    source_node = when(col("lower") == min_neighbour, col("node")).otherwise(
        col("lower")
    )
    return edges_df.select(
        source_node.alias("node"), min_neighbour.alias("lower")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("lower", "node")).alias("leaves", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("links"), F.sum("leaves").alias("leaving")
    )
    return degrees_df.filter("leaving > 0 and links > 1").count() == 0
