"""Exact Hamming-distance self-join of 64-bit fingerprints using per-segment popcounts.

Each fingerprint is mapped to a point whose coordinates are the popcounts of its segments. Flipping one bit moves the
point by one along one axis, so the Manhattan distance between two points is a lower bound on their Hamming distance.

The range join buckets the points into unit grids. A cell has too many neighbours to probe in this many dimensions,
so each grid instead ignores some groups of axes, with one grid for every combination of `radius` groups. Points
within the radius differ along at most that many axes, so they share a cell in at least one grid.
"""

import math
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from curbcast.llm.components import find_connected_components
from curbcast.llm.texts import find_run_boundaries
from curbcast.operators.lookup import Lookup, lookup_join
from curbcast.operators.passes import block_count
from curbcast.session import materialize

FINGERPRINT_BITS = 64
# Popcounts concentrate around half the segment width, so segments must be narrow to separate billions of fingerprints.
SEGMENT_BITS = 2
# Comparing a point with this many others takes about as long as shuffling it into the cells of finer grids.
POINTS_PER_BLOCK = 2048
MAX_GRIDS = 128
ROWS_PER_UDF_CALL = 512
POINTS_PER_STRIPE = 64


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int,
    segment_bits: int = SEGMENT_BITS,
    block_size: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return (`node`, `lower`) edges with the same connected components as all `fingerprint` pairs within `radius`.

    Cells with more than `block_size` points are salted into blocks, differently in each grid, and points are first
    compared within each block. This connects almost all of a large near-duplicate cluster in linear time. Only
    points outside a cell's largest component are then compared with its other blocks. Each tile returns a spanning
    forest, so a large cluster causes neither task skew nor a quadratic number of edges.
    """
    if (
        FINGERPRINT_BITS % segment_bits
        or segment_bits == FINGERPRINT_BITS
        or not 0 <= radius < FINGERPRINT_BITS // segment_bits
    ):
        raise ValueError(
            f"Segments must divide the {FINGERPRINT_BITS} bits evenly and outnumber the radius"
        )
    popcounts = segment_popcounts(col("fingerprint"), segment_bits)
    points_df = materialize(
        fingerprints.select("fingerprint").distinct().withColumn("counts", popcounts)
    )
    num_points = points_df.count()
    masks = choose_grid_masks(num_points, radius, segment_bits, block_size)

    cell_ids = array(
        *(xxhash64(lit(mask), col("counts").bitwiseAND(mask)) for mask in masks)
    )
    cells_df = points_df.withColumn("cell", explode(cell_ids))
    skewed_cells = Lookup.of(
        cells_df.groupBy("cell").count().filter(col("count") > block_size)
    )
    num_blocks = coalesce(ceil(col("count") / block_size), lit(1))
    block_id = xxhash64("cell", pmod(xxhash64("cell", "fingerprint"), num_blocks))
    num_udf_calls = block_count(num_points * len(masks), ROWS_PER_UDF_CALL)
    edges_df = _build_spanning_forests(
        skewed_cells.join_to(cells_df, ["cell"], "left").withColumn("tile", block_id),
        num_udf_calls,
        radius,
    )
    if skewed_cells.rows == 0:
        return edges_df

    components_df = find_connected_components(edges_df).toDF("fingerprint", "root")
    members_df = (
        skewed_cells.join_to(cells_df, ["cell"])
        .drop("count")
        .join(components_df, "fingerprint", "left")
    )
    tiles_df = assign_tiles(
        materialize(members_df.withColumn("root", coalesce("root", "fingerprint"))),
        block_size,
    )
    return components_df.toDF("node", "lower").unionByName(
        _build_spanning_forests(tiles_df, num_udf_calls, radius)
    )


def segment_popcounts(fingerprint: Column, segment_bits: int) -> Column:
    """Replace the bits of each segment with its unary-encoded popcount.

    The Manhattan distance between two points then equals the Hamming distance between their encodings.
    """
    one = lit(1).cast("bigint")

    def encode_segment(shift: int) -> Column:
        popcount = bit_count(
            shiftright(fingerprint, shift).bitwiseAND(2**segment_bits - 1)
        )
        return shiftleft(call_function("shiftleft", one, popcount) - 1, shift)

    return reduce(
        lambda acc, segment: acc.bitwiseOR(segment),
        map(encode_segment, range(0, FINGERPRINT_BITS, segment_bits)),
    )


def choose_grid_masks(
    num_points: int, radius: int, segment_bits: int, block_size: int
) -> list[int]:
    """Return one bitmask per grid, selecting the axes that the grid partitions on.

    Uses the fewest grids for which a random point's cell is expected to fit in one block, subject to `MAX_GRIDS`.
    """
    num_axes = FINGERPRINT_BITS // segment_bits
    collision_probability = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    num_groups = radius + 1
    while (
        num_points
        * collision_probability ** (num_axes * (num_groups - radius) / num_groups)
        > block_size
        and num_groups < num_axes
        and math.comb(num_groups + 1, radius) <= MAX_GRIDS
    ):
        num_groups += 1
    axis_masks = [
        (2**segment_bits - 1) << shift
        for shift in range(0, FINGERPRINT_BITS, segment_bits)
    ]
    group_masks = [sum(axis_masks[group::num_groups]) for group in range(num_groups)]
    masks = [
        sum(selected_masks)
        for selected_masks in combinations(group_masks, num_groups - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def assign_tiles(members_df: DataFrame, block_size: int) -> DataFrame:
    """Replicate the points of each `cell` once per `tile` they belong to. A tile is a pair of blocks to compare.

    A cell's core is its largest component: the points with the most common `root`. Each non-core ("stray") point
    is compared with every point in the cell. The core is already connected, so core blocks are never paired.
    """
    cell_layouts_df = (
        members_df.groupBy("cell", "root")
        .count()
        .groupBy("cell")
        .agg(
            F.max(struct("count", "root"))["root"].alias("core"),
            ceil(F.max("count") / block_size).alias("core_blocks"),
            ceil((F.sum("count") - F.max("count")) / block_size).alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    core_blocks = col("core_blocks")
    non_core_blocks = col("stray_blocks")
    point_hash = xxhash64("fingerprint")
    is_core = col("root") == col("core")
    block_id = when(is_core, non_core_blocks + pmod(point_hash, core_blocks)).otherwise(
        pmod(point_hash, non_core_blocks)
    )
    num_paired_blocks = when(is_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    return (
        lookup_join(members_df, cell_layouts_df, ["cell"])
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .select(
            *members_df.columns,
            xxhash64(
                "cell", least(block_id, "other"), greatest(block_id, "other")
            ).alias("tile"),
        )
    )


def _build_spanning_forests(
    tiles_df: DataFrame, num_udf_calls: int, radius: int
) -> DataFrame:
    """Build a spanning forest for each `tile`, batching small tiles into shared Python UDF calls."""
    return (
        tiles_df.select(
            "tile",
            "fingerprint",
            "counts",
            pmod("tile", lit(num_udf_calls)).alias("call"),
        )
        .groupBy("call")
        .applyInArrow(
            lambda table: _compute_tile_edges(table, radius),
            "node bigint, lower bigint",
        )
    )


def _compute_tile_edges(table: pa.Table, radius: int) -> pa.Table:
    table = table.sort_by([("tile", "ascending"), ("fingerprint", "ascending")])
    tile_ids, fingerprints, popcounts = (
        table[name].to_numpy() for name in ("tile", "fingerprint", "counts")
    )
    roots = fingerprints.copy()
    for start, end in pairwise(find_run_boundaries(tile_ids)):
        if end - start > 1:
            tile_fingerprints = fingerprints[start:end]
            roots[start:end] = tile_fingerprints[
                _find_tile_roots(
                    tile_fingerprints.view(np.uint64),
                    popcounts[start:end].view(np.uint64),
                    radius,
                )
            ]
    has_edge = roots != fingerprints
    return pa.table({"node": fingerprints[has_edge], "lower": roots[has_edge]})


def _find_tile_roots(
    fingerprints: np.ndarray, popcounts: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each point's connected component within a tile."""
    roots = np.arange(len(fingerprints))
    for start in range(0, len(roots), POINTS_PER_STRIPE):
        manhattan = np.bitwise_count(
            popcounts[start : start + POINTS_PER_STRIPE, None] ^ popcounts[start:]
        )
        candidate_pairs = start + np.stack(
            np.divmod(np.flatnonzero(manhattan <= radius), manhattan.shape[1])
        )
        hamming = np.bitwise_count(
            fingerprints[candidate_pairs[0]] ^ fingerprints[candidate_pairs[1]]
        )
        roots = _union_pairs(roots, candidate_pairs[:, hamming <= radius])
    return roots


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: link roots to lower roots and compress paths until every pair shares a root."""
    while (is_unmerged := roots[pairs[0]] != roots[pairs[1]]).any():
        pairs = roots[pairs[:, is_unmerged]]
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
