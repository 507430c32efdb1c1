"""Groups near-duplicate embeddings by bucketing them with spherical-cap filters and verifying pairs in each bucket.

Identical vectors are deduplicated into one node. A pair is counted only in its first shared bucket, and each tile
emits one neighbour count and one edge per node, so the number of output rows is linear in the size of a group.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.arrays import (
    hash_combine,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from ledgersift.llm.blocks import Columns, map_blocks, map_groups
from ledgersift.llm.cap_filters import SphericalCapFilters
from ledgersift.llm.linking import find_linked_components, label_components
from ledgersift.llm.tiles import (
    TILE_KEY,
    compute_intersection_sizes,
    plan_tiles,
    get_tile_pairs,
)
from ledgersift.operators.joins import join_groups
from ledgersift.workspace import materialize, release

# Filters are tuned so that about this many unrelated vectors pass each one.
FILTER_VECTORS = 128
BLOCK_VECTORS = 1_024

# Sample size for detecting dense clusters that would overflow a block. This is only an optimization to skip comparisons.
SAMPLED_VECTORS = 2_048
SAMPLED_PER_BALL = 4
_NO_BALL = -1


def group_similar_embeddings(
    embeddings: DataFrame, cosine: float = 0.9, recall: float = 0.995
) -> DataFrame:
    """Link vectors whose cosine similarity, computed in double precision, is at least `cosine`.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with probability `recall`,
    and more similar pairs with higher probability. Returns for each row `vec_id`, `n_links` (the number of other
    rows linked directly), `component_id` (the smallest id in its connected component, including its own) and
    `kept` (whether the row has that id).

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked. Neither are
    vectors of different dimensions. Duplicate rows are linked to each other. A row with a null id is linked
    like any other and is kept only if all ids in its component are null. Other columns are ignored, and empty
    input produces empty output.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "Use a cosine above 0 and at most 1, and a recall between 0 and 1."
        )
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"), valid_vector.alias("embedding")
    )
    rows = rows.withColumn(
        "digest",
        F.struct(
            F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")
        ),
    )

    agg_exprs = (
        F.any_value(vector).alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    nodes = rows.where(vector.isNotNull()).groupBy("digest").agg(*agg_exprs)
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    links = _links(nodes, cosine, recall)

    neighbour_counts = links.groupBy("node").agg(
        F.sum("neighbours").alias("neighbours")
    )
    labelled_nodes = nodes.join(find_linked_components(links), "node", "left").join(
        neighbour_counts, "node", "left"
    )
    n_links = F.coalesce("neighbours", F.lit(0)) + F.col("copies") - 1
    component = F.coalesce("component", "node").alias("component")
    labelled_nodes = materialize(
        labelled_nodes.select(
            "digest", "node", "copies", "first_id", n_links.alias("n_links"), component
        )
    )
    release(nodes, links)
    component_ids = labelled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("nodes")
    )
    assignments = join_groups(
        labelled_nodes, component_ids, ["component"], "nodes"
    ).select("digest", "copies", "n_links", "component_id")

    valid_rows = join_groups(
        rows.where(vector.isNotNull()).select("vec_id", "digest"),
        assignments,
        ["digest"],
        "copies",
    )
    invalid_rows = rows.where(vector.isNull()).select("vec_id", F.lit(0), "vec_id")
    result = valid_rows.select("vec_id", "n_links", "component_id").union(invalid_rows)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(nodes: DataFrame, cosine: float, recall: float) -> DataFrame:
    """Return edges from `node` to an `other` node in its component, each with a partial count of its `neighbours`."""
    count = nodes.count()
    filters = SphericalCapFilters.tuned(FILTER_VECTORS / max(count, 1), cosine, recall)
    # Vectors within half the threshold angle of a centre form a ball, whose members are all linked without comparison.
    radius = math.sqrt((1 + cosine) / 2) + 1e-9
    decode = partial(
        _decode,
        filters=filters,
        centres=_select_ball_centres(nodes, count, radius),
        radius=radius,
    )
    vector_type = nodes.schema["embedding"].dataType.simpleString()
    schema = f"node bigint, copies bigint, embedding {vector_type}, ball int, filters array<bigint>"
    score_bytes = 16 * filters.codes * filters.words
    bucketed_nodes = materialize(
        map_blocks(
            nodes.select("node", "copies", "embedding"),
            decode,
            schema,
            row_bytes=score_bytes,
        )
    )

    entries = bucketed_nodes.select(
        "node", "ball", F.explode("filters").alias("bucket")
    )
    in_balls = entries.where(F.col("ball") != _NO_BALL)
    main_balls = in_balls.groupBy("bucket").agg(
        F.mode("ball", True).alias("main_ball"), F.count("*").alias("members")
    )
    members = join_groups(in_balls, main_balls, ["bucket"], "members")
    members = members.select(
        "bucket", "node", (F.col("ball") == F.col("main_ball")).alias("settled")
    )
    outside_balls = entries.where(F.col("ball") == _NO_BALL).select(
        "bucket", "node", F.lit(False)
    )
    members = materialize(members.union(outside_balls))
    tiles = plan_tiles(members.withColumn("load", F.lit(1)), BLOCK_VECTORS).join(
        bucketed_nodes, "node"
    )
    verified_links = map_groups(
        tiles,
        TILE_KEY,
        partial(_verify_candidate_pairs, cosine=cosine),
        "node bigint, other bigint, neighbours bigint",
    )

    in_balls = bucketed_nodes.where(F.col("ball") != _NO_BALL).select(
        "node", "copies", "ball"
    )
    ball_stats = in_balls.groupBy("ball").agg(
        F.min("node").alias("other"), F.sum("copies").alias("rows")
    )
    implied_links = join_groups(in_balls, ball_stats, ["ball"], "rows").select(
        "node", "other", F.col("rows") - F.col("copies")
    )
    links = materialize(verified_links.union(implied_links))
    release(bucketed_nodes, members)
    return links


def _unit_vectors_by_dimension(
    vectors: pa.Array,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group valid vectors by dimension and return each group's row indices and L2-normalized matrix."""
    dims = vectors.value_lengths().to_numpy()
    groups = []
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(indices).flatten().to_numpy().reshape(-1, dim).astype(float)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        groups.append((indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)))
    return groups


def _select_ball_centres(
    nodes: DataFrame, count: int, radius: float
) -> list[np.ndarray]:
    sampled_nodes = nodes.sample(min(2 * SAMPLED_VECTORS / max(count, 1), 1.0), seed=0)
    sample = (
        sampled_nodes.orderBy("digest")
        .limit(SAMPLED_VECTORS)
        .select("embedding")
        .toArrow()
    )
    centres = []
    min_cluster_size = max(
        SAMPLED_PER_BALL, BLOCK_VECTORS * len(sample) / max(count, 1)
    )
    for _, unit_vectors in _unit_vectors_by_dimension(
        sample["embedding"].combine_chunks()
    ):
        is_near = unit_vectors @ unit_vectors.T >= radius
        while (
            cluster_mask := is_near[is_near.sum(axis=1).argmax()].copy()
        ).sum() >= min_cluster_size:
            centre = unit_vectors[cluster_mask].sum(axis=0)
            centres.append(centre / np.linalg.norm(centre))
            is_near[:, cluster_mask] = False
    return centres


def _decode(
    block: pa.RecordBatch,
    filters: SphericalCapFilters,
    centres: list[np.ndarray],
    radius: float,
) -> Columns:
    ball_ids = np.full(len(block), _NO_BALL)
    parent_indices = []
    buckets = []
    for indices, unit_vectors in _unit_vectors_by_dimension(block["embedding"]):
        for ball_id, centre in reversed(list(enumerate(centres))):
            if len(centre) == unit_vectors.shape[1]:
                ball_ids[indices[unit_vectors @ centre >= radius]] = ball_id
        row_indices, filter_ids = filters.passed(unit_vectors)
        parent_indices.append(indices[row_indices])
        buckets.append(
            hash_combine(
                filter_ids.astype(np.uint64),
                np.full(len(filter_ids), unit_vectors.shape[1]),
            ).view(np.int64)
        )
    parent_indices = np.concatenate(parent_indices)
    buckets = np.concatenate(buckets)
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=len(block)))
    return (
        *block.columns,
        ball_ids,
        pa.LargeListArray.from_arrays(offsets, buckets[np.argsort(parent_indices)]),
    )


def _verify_candidate_pairs(tile: pa.Table, cosine: float) -> Columns:
    left, right, is_candidate = get_tile_pairs(tile)
    [(_, unit_vectors)] = _unit_vectors_by_dimension(tile["embedding"].combine_chunks())
    ball_ids = tile["ball"].to_numpy()
    is_candidate &= (ball_ids[left, None] != ball_ids[right]) | (
        ball_ids[right] == _NO_BALL
    )
    is_link = is_candidate & (unit_vectors[left] @ unit_vectors[right].T >= cosine)
    if not is_link.any():
        return [], [], []

    filters = tile["filters"].combine_chunks()
    buckets = filters.flatten().to_numpy()
    is_earlier = buckets < tile["bucket"][0].as_py()
    earlier_counts = np.bincount(
        lengths_to_parent_indices(filters.value_lengths().to_numpy())[is_earlier],
        minlength=len(tile),
    )
    src, dst = np.nonzero(
        is_link
        & (
            compute_intersection_sizes(buckets[is_earlier], earlier_counts, left, right)
            == 0
        )
    )
    src, dst = left[src], right[dst]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    neighbour_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    columns = (
        nodes,
        nodes[label_components(len(tile), src, dst)],
        neighbour_counts.astype(np.int64),
    )
    return [column[neighbour_counts > 0] for column in columns]
