"""Detects exact and fuzzy matches of benchmark items in a corpus, to keep test data out of training sets.

Items are indexed in shards of bounded size, and the corpus is scanned once per shard without shuffling
its text. See `cgk` for the matching algorithm.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.blocks import Columns, map_blocks
from ledgersift.llm.cgk import ItemIndex
from ledgersift.llm.corpus import DOC_FIELD_DDL, texts, without
from ledgersift.workspace import materialize

_SEARCH_BLOCK_BYTES = 1 << 20
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Decontaminator:
    """Finds documents with a passage that matches a benchmark item within `max_edit_share` word edits per item word.

    Words are case-insensitive runs of letters and digits. Every match is verified by its exact edit distance,
    and verbatim items are always found. Hash functions are added until a fraction `recall` of simulated passages
    with the maximum allowed edits is detected. Each benchmark shard holds about `shard_bytes` of text.

    Item lines with at least `min_line_words` words are also searched separately. This catches a question without
    its answer, or an item whose middle was removed by line deduplication. Items or lines longer than 64 words
    are split into equal segments of at most 64 words, which are matched independently to catch excerpts.

    Items with fewer than `min_words` words, including null or empty ones, are too short to show contamination
    and never match. Duplicate items count once, and item ids may be null. Null or empty documents are clean.
    Document ids may be null or duplicated, and duplicate rows get the same result. Items and documents are never
    truncated. Other columns may have any name. An empty benchmark leaves all documents clean, and an empty
    corpus gives empty output.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    min_line_words: int = 8
    shard_bytes: int = 2 << 20

    def __post_init__(self):
        if not (
            0 <= self.max_edit_share <= 0.3
            and 0 < self.recall < 1
            and self.min_words >= 2
        ):
            raise ValueError(
                "Use an edit share of 0 to 0.3, a recall between 0 and 1, and at least two words."
            )

    def leaks(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `item_id`, `is_part`, `edits` and `end_word` for each matching document-item pair.

        Each row describes the closest full-item match, falling back to the closest line or segment match.
        """
        return self._search(documents, benchmark).select(
            "doc.doc_id", "item_id", "is_part", "edits", "end_word"
        )

    def report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated`, the sorted matching `item_ids` and the minimum `edits` for each row."""
        sorted_ids = F.sort_array(F.collect_set(F.struct("item_id")))["item_id"]
        matches = self._search(documents, benchmark)
        matches_by_doc = matches.groupBy("doc").agg(
            sorted_ids.alias("item_ids"), F.min("edits").alias("edits")
        )
        joined = texts(documents).select("doc").join(matches_by_doc, "doc", "left")
        item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
        return joined.select(
            "doc.doc_id", F.isnotnull("edits").alias("contaminated"), item_ids, "edits"
        )

    def drop_contaminated(
        self, documents: DataFrame, benchmark: DataFrame
    ) -> DataFrame:
        """Drop rows that match any benchmark item and return the rest unchanged."""
        return without(documents, self._search(documents, benchmark))

    def _search(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        text = F.make_valid_utf8("text")
        lines = F.filter(
            F.split(text, "\n"),
            lambda line: F.regexp_count(line, F.lit(_WORD_PATTERN))
            >= self.min_line_words,
        )
        passages = F.posexplode(F.array_union(F.array(text), lines)).alias(
            "part", "text"
        )
        items = benchmark.select(F.col("item_id").cast("long"), passages)
        num_shards = (
            items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
        ) // self.shard_bytes + 1
        shard_id = F.pmod(F.xxhash64("item_id", "text"), num_shards)
        shard_matches = [
            self._scan(texts(documents), items.where(shard_id == i).distinct())
            for i in range(num_shards)
        ]
        closest = F.min(F.struct("is_part", "edits", "end_word")).alias("closest")
        return (
            reduce(DataFrame.union, shard_matches)
            .groupBy("doc", "item_id")
            .agg(closest)
            .select("*", "closest.*")
        )

    def _scan(self, corpus: DataFrame, shard: DataFrame) -> DataFrame:
        items = shard.toArrow()
        index = ItemIndex(
            items["text"].combine_chunks(),
            self.max_edit_share,
            self.recall,
            self.min_words,
        )
        item_metadata = items["item_id"].combine_chunks(), items["part"].to_numpy() > 0
        broadcast_index = corpus.sparkSession.sparkContext.broadcast(
            (index, *item_metadata)
        )

        def search_block(block: pa.RecordBatch) -> Columns:
            item_index, item_ids, is_line = broadcast_index.value
            block_matches = np.array(list(item_index.leaks(block["text"])), np.int64)
            doc_rows, item_rows, is_segment, edits, end = block_matches.reshape(-1, 5).T
            return (
                block["doc"].take(doc_rows),
                item_ids.take(item_rows),
                is_line[item_rows] | (is_segment > 0),
                edits,
                end,
            )

        schema = (
            f"{DOC_FIELD_DDL}, item_id bigint, is_part boolean, edits int, end_word int"
        )
        matches = materialize(
            map_blocks(corpus, search_block, schema, _SEARCH_BLOCK_BYTES)
        )
        broadcast_index.destroy()
        return matches
