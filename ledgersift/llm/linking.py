"""Groups linked near-duplicates into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def label_components(size: int, node: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Label each of `size` nodes with the smallest node in its component, given the edges `(node[i], other[i])`."""
    roots = np.arange(size)
    while len(node):
        np.minimum.at(roots, np.maximum(node, other), np.minimum(node, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[node] != roots[other]
        node = roots[node[roots_differ]]
        other = roots[other[roots_differ]]
    return roots


def find_linked_components(links: DataFrame) -> DataFrame:
    """Return a `(node, component)` row for every node in a materialized `(node, other)` edge list.

    Each task first reduces about `LINKS_PER_TASK` edges to star graphs, which avoids most distributed iterations.
    """

    def to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [np.stack([batch["node"], batch["other"]]) for batch in batches]
        if endpoints:
            nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
            roots = label_components(len(nodes), *node_indices.reshape(2, -1))
            yield pa.record_batch({"node": nodes, "other": nodes[roots]})

    partitioned_links = links.select("node", "other").repartition(
        links.count() // LINKS_PER_TASK + 1
    )
    return connected_components(
        partitioned_links.mapInArrow(to_star_edges, "node bigint, other bigint"),
        "node",
        "other",
    )
