"""Partitions the pairwise comparisons within arbitrarily large buckets into tiles of bounded size.

Bucket members are hash-partitioned into blocks, and a tile compares a block with itself or with one other
block. Each task processes a tile with matrix operations and returns a summary, so pairs are never materialized as rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.arrays import lengths_to_parent_indices, concat_ranges, find_runs
from ledgersift.operators.joins import join_groups

TILE_KEY = ("bucket", "low_block", "high_block")

_VALUE_BATCH_SIZE = 2_048


def plan_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Assign rows of `bucket, node, load, settled` to tiles, returning `TILE_KEY`, `node` and its `block`.

    Each block has a total load of about `block_load`. Every pair in a bucket is compared in exactly one tile,
    unless both members are `settled`, i.e. already known to be in the same cluster. A bucket with one large
    settled cluster and a few other members therefore takes linear time.
    """

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.col("load"))) / block_load),
            F.count_if(condition),
        )

    settled = F.col("settled")
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        count_blocks(~settled).alias("open_blocks"),
        count_blocks(settled).alias("settled_blocks"),
    )
    has_pairs = (F.col("members") > 1) & (F.col("open_blocks") > 0)
    joined = join_groups(
        members.select("bucket", "node", "settled"),
        sizes.where(has_pairs),
        ["bucket"],
        "members",
        has_pairs,
    )

    node_hash = F.xxhash64("bucket", "node")
    open_blocks = F.col("open_blocks")
    block = F.when(
        settled, open_blocks + F.pmod(node_hash, "settled_blocks")
    ).otherwise(F.pmod(node_hash, open_blocks))
    num_partners = open_blocks + F.when(settled, 0).otherwise(F.col("settled_blocks"))
    assignments = joined.select(
        "bucket",
        "node",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner"),
    )
    low = F.least("block", "partner").alias("low_block")
    high = F.greatest("block", "partner").alias("high_block")
    return assignments.select("bucket", low, high, "node", "block")


def get_tile_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right blocks, and a boolean mask of the pairs to compare."""
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in TILE_KEY[1:]
    )
    return left, right, (block[left, None] != block[right]) | (left[:, None] < right)


def compute_intersection_sizes(
    values: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each `left` and `right` set pair, given flattened `values` and set `sizes`."""
    order = np.argsort(values)
    run_starts, run_lengths = find_runs(values[order])
    run_starts = run_starts[run_lengths > 1]
    run_lengths = run_lengths[run_lengths > 1]
    set_indices = lengths_to_parent_indices(sizes)[order]
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(run_starts), _VALUE_BATCH_SIZE):
        batch = slice(start, start + _VALUE_BATCH_SIZE)
        incidence = np.zeros((len(sizes), len(run_starts[batch])), np.float32)
        incidence[
            set_indices[concat_ranges(run_starts[batch], run_lengths[batch])],
            lengths_to_parent_indices(run_lengths[batch]),
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
