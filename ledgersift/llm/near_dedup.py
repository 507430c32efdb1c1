"""Clusters near-duplicate documents using LSH banding of DartMinHash signatures and exact verification.

Identical texts collapse into one node. Nodes whose signatures match in a band share a bucket, and bucket
members are compared exactly, in tiles. Each tile emits only the edges needed to preserve connectivity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.arrays import to_binary_array, lengths_to_offsets
from ledgersift.llm.blocks import Columns, map_blocks, map_groups
from ledgersift.llm.corpus import DOC_FIELD_DDL, texts, wrap_rows_with_doc_key
from ledgersift.llm.darts import WeightedSets
from ledgersift.llm.linking import find_linked_components, label_components
from ledgersift.llm.tiles import (
    TILE_KEY,
    compute_intersection_sizes,
    plan_tiles,
    get_tile_pairs,
)
from ledgersift.operators.joins import join_groups
from ledgersift.workspace import materialize, release

# Approximate number of shingles per tile block. A fixed overhead per text also bounds the texts per block.
BLOCK_SHINGLES = 1 << 19
TEXT_LOAD = 512

_SIGNING_BYTES = 1 << 18
# Two independent hashes make collisions negligible, even across many billions of texts.
_TEXT = ["text_hash", "second_hash"]


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links texts whose shingles have a weighted Jaccard similarity of at least `similarity`.

    A shingle is `shingle_words` consecutive lowercase words, weighted by its frequency. Pairs below the
    threshold are never linked. A pair with similarity s is missed with probability
    `(1 - s ** band_width) ** bands`: with the defaults, 5e-5 at 0.8 and 2e-10 at 0.9. A duplicate class is
    a connected component of these links, and one row with its smallest id is kept.

    A text shorter than a shingle counts as a single shingle, so null, empty and blank texts form one class.
    Identical rows are treated like any other duplicates, and only one is kept. A row with a null id is kept
    only if every id in its class is null. Texts are never truncated. Other columns may have any name. Empty
    input produces empty output.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_width: int = 5

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `class_id` (the smallest id in the class), `class_size` and `kept` for each row."""
        return self._classify(documents).select(
            "doc.doc_id", "class_id", "class_size", "kept"
        )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """Deduplicate `documents`, returning one unchanged row per class."""
        kept_docs = self._classify(documents).where("kept")
        return (
            wrap_rows_with_doc_key(documents)
            .dropDuplicates(["doc"])
            .join(kept_docs, "doc", "left_semi")
            .select("row.*")
        )

    def _classify(self, documents: DataFrame) -> DataFrame:
        corpus = texts(documents)
        hashed = corpus.withColumn("second_hash", F.xxhash64(F.lit(1), "text"))
        schema = (
            f"{DOC_FIELD_DDL}, second_hash bigint, shingles bigint, signature binary"
        )
        signatures = map_blocks(
            hashed, self._sign, schema, _SIGNING_BYTES, row_bytes=2_048
        )
        rows = materialize(
            signatures.select(
                "*", "doc.text_hash", F.monotonically_increasing_id().alias("row")
            )
        )

        representative = F.min(
            F.struct(F.isnull("doc.doc_id").alias("lacks_id"), "doc", "row")
        )
        signature_aggs = (
            F.any_value(name).alias(name) for name in ("shingles", "signature")
        )
        nodes = rows.groupBy(*_TEXT).agg(
            representative.alias("first"), F.count("*").alias("copies"), *signature_aggs
        )
        nodes = materialize(nodes.withColumn("node", F.col("first.row")))

        components = find_linked_components(self._links(nodes, corpus))
        labeled_nodes = nodes.join(components, "node", "left").select(
            *_TEXT,
            "first",
            "copies",
            F.coalesce("component", "node").alias("component"),
        )
        labeled_nodes = materialize(labeled_nodes)
        classes = labeled_nodes.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
        )
        node_classes = join_groups(
            labeled_nodes.drop("first"), classes, ["component"], "class_size"
        )
        return join_groups(
            rows.select("doc", "row", *_TEXT), node_classes, _TEXT, "copies"
        ).select(
            "doc",
            F.col("keeper.doc.doc_id").alias("class_id"),
            "class_size",
            (F.col("row") == F.col("keeper.row")).alias("kept"),
        )

    def _links(self, nodes: DataFrame, corpus: DataFrame) -> DataFrame:
        members = materialize(self._shared_buckets(nodes))
        candidate_nodes = nodes.join(members, "node", "left_semi").select(
            "node", "first.doc"
        )
        candidate_texts = (
            corpus.dropDuplicates(["doc"])
            .join(candidate_nodes, "doc")
            .select("node", "text")
        )
        shingle_bags = materialize(
            map_blocks(
                candidate_texts, self._spell_out, "node bigint, bag array<bigint>"
            )
        )

        large_buckets = members.where(F.col("bucket_load") > BLOCK_SHINGLES)
        small_buckets = members.where(F.col("bucket_load") <= BLOCK_SHINGLES)
        unresolved = small_buckets.select(
            "bucket", "node", "shingles", F.lit(False).alias("settled")
        )
        if large_buckets.isEmpty():
            edges = self._compare(unresolved, shingle_bags)
        else:
            pivot_edges, remaining_members = self._thin_out(large_buckets, shingle_bags)
            edges = self._compare(
                unresolved.union(remaining_members), shingle_bags
            ).union(pivot_edges)
        edges = materialize(edges)
        release(members, shingle_bags)
        return edges

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return the members of multi-member LSH buckets, deduplicating buckets with identical membership."""
        band_bytes = 2 * self.band_width
        band_hashes = (
            F.xxhash64(
                F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self.bands)
        )
        entries = nodes.select(
            "node", "shingles", F.explode(F.array(*band_hashes)).alias("bucket")
        )
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("members"),
            F.sum(F.col("shingles") + TEXT_LOAD).alias("bucket_load"),
            F.bit_xor(F.xxhash64("node")).alias("roll"),
        )
        shared_buckets = bucket_stats.where(F.col("members") > 1).groupBy(
            "members", "bucket_load", "roll"
        )
        shared_buckets = shared_buckets.agg(F.min("bucket").alias("bucket")).drop(
            "roll"
        )
        return join_groups(
            entries,
            shared_buckets,
            ["bucket"],
            "members",
            where=F.col("members").isNotNull(),
        )

    def _thin_out(
        self, members: DataFrame, shingle_bags: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Prune most comparisons in large buckets in linear time, without losing connectivity.

        A member is dropped if it has too many unique shingles to reach the similarity threshold with any other.
        The rest are compared with a pivot, the most typical member, and are marked `settled` if they match it.
        Returns the pivot edges and the remaining members.
        """
        node_shingles = shingle_bags.join(members, "node", "left_semi").select(
            "node", F.explode("bag").alias("shingle")
        )
        shingle_counts = node_shingles.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("node").alias("node")
        )
        unique_counts = (
            shingle_counts.where(F.col("holders") == 1)
            .groupBy("node")
            .agg(F.count("*").alias("own"))
        )
        member_stats = materialize(
            members.join(unique_counts, "node", "left")
            .fillna({"own": 0})
            .drop("members")
        )

        bucket_stats = member_stats.groupBy("bucket").agg(
            F.count("*").alias("members"),
            F.min("shingles").alias("fewest"),
            F.min_by("node", F.struct(F.col("own") / F.col("shingles"), "node")).alias(
                "pivot"
            ),
        )
        max_overlap = F.col("shingles") - F.col("own")
        can_match = (
            max_overlap / (F.col("own") + F.greatest("fewest", max_overlap))
            >= self.similarity
        )
        candidates = materialize(
            join_groups(
                member_stats, bucket_stats, ["bucket"], "members", where=can_match
            )
        )

        pivot_edges = materialize(
            self._compare(
                candidates.withColumn("settled", F.col("node") != F.col("pivot")),
                shingle_bags,
            )
        )
        matched_nodes = pivot_edges.select(
            "bucket", F.explode(F.array("node", "other")).alias("node")
        ).distinct()
        flagged = candidates.join(
            matched_nodes.withColumn("reached", F.lit(True)), ["bucket", "node"], "left"
        )
        return pivot_edges, flagged.select(
            "bucket", "node", "shingles", F.isnotnull("reached").alias("settled")
        )

    def _compare(self, members: DataFrame, shingle_bags: DataFrame) -> DataFrame:
        tiles = plan_tiles(
            members.withColumn("load", F.col("shingles") + TEXT_LOAD), BLOCK_SHINGLES
        )
        return map_groups(
            tiles.join(shingle_bags, "node"),
            TILE_KEY,
            self._link_tile,
            "bucket bigint, node bigint, other bigint",
        )

    def _sign(self, batch: pa.RecordBatch) -> Columns:
        shingle_sets = WeightedSets.of_shingles(batch["text"], self.shingle_words)
        num_hashes = self.bands * self.band_width
        minhashes = shingle_sets.signatures(num_hashes).astype("<u2")
        signatures = to_binary_array(minhashes, np.arange(len(batch) + 1) * num_hashes)
        return (
            batch["doc"],
            batch["second_hash"],
            np.bincount(shingle_sets.owners, shingle_sets.weights).astype(np.int64),
            signatures,
        )

    def _spell_out(self, batch: pa.RecordBatch) -> Columns:
        """Expand a shingle of weight w into w distinct values, reducing weighted overlap to set intersection."""
        row_indices, elements, _ = WeightedSets.of_shingles(
            batch["text"], self.shingle_words
        ).strips()
        return batch["node"], pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.bincount(row_indices)), elements.view(np.int64)
        )

    def _link_tile(self, tile: pa.Table) -> Columns:
        left, right, pair_mask = get_tile_pairs(tile)
        shingle_bags = tile["bag"].combine_chunks()
        sizes = shingle_bags.value_lengths().to_numpy()
        overlap = compute_intersection_sizes(
            shingle_bags.flatten().to_numpy(), sizes, left, right
        )
        left_idx, right_idx = np.nonzero(
            pair_mask
            & (
                overlap / (sizes[left, None] + sizes[right] - overlap)
                >= self.similarity
            )
        )
        nodes = tile["node"].to_numpy()
        roots = nodes[label_components(len(tile), left[left_idx], right[right_idx])]
        return [
            column[roots != nodes]
            for column in (tile["bucket"].to_numpy(), nodes, roots)
        ]
