"""Exact substring deduplication of a corpus, using run-length indexes instead of a global suffix array.

1. Split texts into phrases (see `phrases`). Only phrases with the same anchor can share a window.
2. Shuffle the phrase fingerprints by anchor. This drops singleton phrases and deduplicates exact copies
   to their first occurrence, like the dictionary of a prefix-free parse.
3. Index the distinct phrases of each anchor and use their matching statistics to mark duplicate windows.
4. Merge the marked spans per document and remove them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    lengths_to_offsets,
    find_runs,
)
from ledgersift.llm.blocks import Columns, map_blocks, map_sorted_groups
from ledgersift.llm.corpus import DOC_FIELD_DDL, texts
from ledgersift.llm.phrases import split_into_phrases, flag_duplicate_windows
from ledgersift.operators.columns import with_columns_no_pushdown
from ledgersift.operators.joins import join_groups
from ledgersift.session import get_shuffle_partitions
from ledgersift.workspace import materialize, release

MATCH_BYTES = 100

# Maximum number of phrases indexed per anchor. Larger anchors fall back to a group-by to find duplicate windows.
INDEXED_PHRASES = 16_384

# Hot anchors are detected by sampling and salted to spread them across tasks. Sampling never affects the result.
SAMPLED_SHARE = 1 / 64
FREQUENT_IN_SAMPLE = 16
MAX_FREQUENT = 65_536

_CUTTING_BYTES = 1 << 18
_FINGERPRINT = f"{DOC_FIELD_DDL}, start int, windows int, repeats int, anchor bigint, content bigint"


def remove_repeats(documents: DataFrame, match_bytes: int = MATCH_BYTES) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `match_bytes` bytes that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Matches may overlap,
    never cross documents, and are evaluated on the original input. Returns `doc_id`, `n_bytes`, the maximal
    `removed` spans (`start`, exclusive `end`) and the `kept` bytes per row. `kept` may start or end mid-character.

    Null text is treated as empty, and texts shorter than `match_bytes` are unchanged. Null ids sort first.
    Different texts with the same id are ordered by hash; rows with the same id and text count as one document
    and get the same result. Texts are never truncated. Other columns are ignored; empty input gives empty output.
    """
    corpus = texts(documents)
    candidates = materialize(_find_candidate_phrases(corpus, match_bytes))
    variants = materialize(
        _with_phrase_bytes(
            candidates.where(F.col("is_varied") & ~F.col("is_copy")),
            corpus,
            match_bytes,
        )
    )

    first_copy_start = F.col("start") + F.when(F.col("is_copy"), 0).otherwise(
        F.col("windows")
    )
    copy_spans = candidates.where(F.col("is_copy") | (F.col("repeats") > 1)).select(
        "doc",
        first_copy_start.alias("start"),
        (F.expr("start + repeats * windows") + match_bytes - 1).alias("end"),
    )
    indexed_spans = map_sorted_groups(
        variants.where(F.col("variants") <= INDEXED_PHRASES).drop("variants"),
        "anchor",
        ["doc", "start"],
        partial(_mark_matches, window=match_bytes),
        f"{DOC_FIELD_DDL}, start int, end int",
    )
    grouped_spans = _mark_duplicate_windows(
        variants.where(F.col("variants") > INDEXED_PHRASES), match_bytes
    )
    marks = copy_spans.union(indexed_spans).union(grouped_spans).groupBy("doc")
    marks = materialize(
        marks.agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("marks"))
    )
    release(candidates, variants)

    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
    return map_blocks(corpus.join(marks, "doc", "left"), _remove_marked_spans, schema)


def _compute_fingerprints(corpus: DataFrame, window: int) -> DataFrame:
    def fingerprint_block(block: pa.RecordBatch) -> Columns:
        doc_indices, *fields = split_into_phrases(block["text"], window)
        return block["doc"].take(doc_indices), *fields

    return map_blocks(corpus, fingerprint_block, _FINGERPRINT, _CUTTING_BYTES)


def _find_candidate_phrases(corpus: DataFrame, window: int) -> DataFrame:
    """Return the phrases that may contain a duplicate window.

    `is_copy` flags exact copies of an earlier phrase. `is_varied` flags anchors that may have several distinct phrases.
    """
    sample_counts = (
        _compute_fingerprints(corpus.sample(SAMPLED_SHARE, seed=0), window)
        .groupBy("anchor")
        .count()
    )
    hot_anchors = (
        sample_counts.where(F.col("count") >= FREQUENT_IN_SAMPLE)
        .orderBy(F.desc("count"))
        .limit(MAX_FREQUENT)
    )
    phrases = _compute_fingerprints(corpus, window).join(
        F.broadcast(hot_anchors), "anchor", "left"
    )

    num_salts = F.least(
        F.ceil(F.col("count") / FREQUENT_IN_SAMPLE),
        F.lit(get_shuffle_partitions(corpus.sparkSession)),
    )
    salt = F.when(F.isnotnull("count"), F.pmod(F.xxhash64("doc", "start"), num_salts))
    # Repartition once so that the window functions below, whose keys include these, need no further shuffle.
    phrases = (
        phrases.withColumn("lane", salt).drop("count").repartition("anchor", "lane")
    )

    anchor_window = Window.partitionBy("anchor", "lane")
    is_salted = F.isnotnull("lane")
    may_repeat = (
        is_salted | (F.col("repeats") > 1) | (F.count("*").over(anchor_window) > 1)
    )
    phrases = phrases.withColumn("may_repeat", may_repeat).where("may_repeat")
    is_copy = (
        F.rank().over(
            Window.partitionBy("anchor", "lane", "content").orderBy("doc", "start")
        )
        > 1
    )
    is_varied = is_salted | (
        F.min("content").over(anchor_window) != F.max("content").over(anchor_window)
    )
    return phrases.select(
        "doc",
        "start",
        "windows",
        "repeats",
        "anchor",
        is_copy.alias("is_copy"),
        is_varied.alias("is_varied"),
    )


def _with_phrase_bytes(phrases: DataFrame, corpus: DataFrame, window: int) -> DataFrame:
    """Return the deduplicated phrase rows with their `phrase` bytes and their anchor's `variants` count."""
    phrases = phrases.select("doc", "doc.text_hash", "start", "windows", "anchor")
    counted = join_groups(
        phrases,
        phrases.groupBy("anchor").agg(F.count("*").alias("variants")),
        ["anchor"],
        "variants",
    )
    phrase_spans = F.collect_set(
        F.struct("start", "windows", "anchor", "variants")
    ).alias("wanted")
    joined = corpus.dropDuplicates(["doc"]).join(
        counted.groupBy("doc").agg(phrase_spans), "doc"
    )
    joined = with_columns_no_pushdown(joined, {"data": F.col("text").cast("binary")})
    spans_with_bytes = F.transform(
        "wanted",
        lambda span: span.withField(
            "phrase", F.substring("data", span.start + 1, span.windows + window - 1)
        ),
    )
    return joined.select("doc", F.inline(spans_with_bytes)).drop("windows")


def _mark_matches(block: pa.RecordBatch, window: int) -> Columns:
    data, offsets = to_ragged_bytes(block["phrase"])
    positions = np.flatnonzero(
        flag_duplicate_windows(block["anchor"].to_numpy(), data, offsets, window)
    )
    phrase_indices = np.searchsorted(offsets, positions, "right") - 1
    run_starts, run_lengths = find_runs(
        phrase_indices, positions - np.arange(len(positions))
    )
    phrase_indices = phrase_indices[run_starts]
    starts = (
        block["start"].to_numpy()[phrase_indices]
        + positions[run_starts]
        - offsets[phrase_indices]
    )
    return block["doc"].take(phrase_indices), starts, starts + run_lengths + window - 1


def _mark_duplicate_windows(phrases: DataFrame, window: int) -> DataFrame:
    """Mark every occurrence of a window after the first, for anchors with too many phrases for one task."""
    shifts = F.explode(F.sequence(F.lit(0), F.length("phrase") - window)).alias("shift")
    windows = phrases.select("*", shifts).select(
        "doc",
        "doc.text_hash",
        (F.col("start") + F.col("shift")).alias("start"),
        F.unhex(F.md5(F.substring("phrase", F.col("shift") + 1, window))).alias(
            "digest"
        ),
    )
    position = F.struct("doc", "start")
    first_seen = windows.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    duplicates = join_groups(
        windows,
        first_seen.where(F.col("copies") > 1),
        ["digest"],
        "copies",
        where=position > F.col("first"),
    )
    return duplicates.select("doc", "start", (F.col("start") + window).alias("end"))


def _remove_marked_spans(block: pa.RecordBatch) -> Columns:
    data, offsets = to_ragged_bytes(block["text"])
    marks = block["marks"].flatten()
    doc_indices = pc.list_parent_indices(block["marks"]).to_numpy()
    starts = marks.field("start").to_numpy() + offsets[doc_indices]
    running_max_end = np.maximum.accumulate(
        marks.field("end").to_numpy() + offsets[doc_indices]
    )
    run_starts, run_lengths = find_runs(
        doc_indices, np.cumsum(starts > np.roll(running_max_end, 1))
    )
    doc_indices = doc_indices[run_starts]
    starts = starts[run_starts]
    ends = running_max_end[run_starts + run_lengths - 1]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    kept_bytes = np.diff(offsets) - np.bincount(
        doc_indices, ends - starts, len(block)
    ).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    removed = pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(block))), spans
    )
    return (
        block["doc"].field("doc_id"),
        np.diff(offsets),
        removed,
        to_binary_array(data[keep_mask], lengths_to_offsets(kept_bytes)),
    )
