"""Connected components by alternating star contractions (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter, and the
number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.joins import join_groups
from ledgersift.workspace import materialize, release


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return `(node, component)` for every node linked to another. A component's ID is its smallest node."""
    links_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    links_df = materialize(links_df.where(F.col("node") != F.col("parent")).distinct())
    while not _has_converged(links_df):
        previous_df = links_df
        links_df = materialize(_merge_parents(_compress_paths(links_df)))
        release(previous_df)
    members_df = links_df.select("node", F.col("parent").alias("component"))
    return members_df.union(links_df.select("parent", "parent").distinct())


def _find_min_parents(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(
        F.min("parent").alias("smallest"), F.count("*").alias("links")
    )


def _compress_paths(links_df: DataFrame) -> DataFrame:
    """Repoint each link to its parent's smallest parent, if it has one (the large-star step)."""
    candidates_df = links_df.select(
        F.col("node").alias("parent"), F.col("parent").alias("smallest")
    ).union(links_df.select("parent", "parent"))
    grandparents_df = candidates_df.groupBy("parent").agg(
        F.min("smallest").alias("smallest"), F.count("*").alias("links")
    )
    return (
        join_groups(links_df, grandparents_df, ["parent"], "links")
        .select("node", F.col("smallest").alias("parent"))
        .distinct()
    )


def _merge_parents(links_df: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and link its other parents to that one (the small-star step)."""
    joined_df = join_groups(links_df, _find_min_parents(links_df), ["node"], "links")
    node = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        node.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _has_converged(links_df: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    endpoints_df = links_df.select("node", F.lit(True).alias("is_child")).union(
        links_df.select("parent", F.lit(False))
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return nodes_df.where(F.col("is_child") & (F.col("links") > 1)).isEmpty()
