"""Scores documents by their marginal probability in a subword lattice.

Pieces never span whitespace, so a document's lattice is the concatenation of its word lattices. The forward and
backward passes therefore run once per distinct word in the corpus, and word scores are summed per document.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgersift.llm.arrays import lengths_to_offsets
from ledgersift.llm.blocks import BLOCK_BYTES, Columns, map_blocks
from ledgersift.llm.corpus import texts
from ledgersift.llm.lattice import PieceModel
from ledgersift.llm.words import TokenizedTexts, lookup_indices
from ledgersift.workspace import materialize

# The most frequent words are broadcast, up to this many bytes. The rest are looked up with a join.
COMMON_WORD_BYTES = 24 << 20
END_OF_TEXT = ""

_TERMS = ("known", "log_count", "log_marginal")


def score_documents(
    documents: DataFrame,
    model: PieceModel,
    held_out: Column,
    passes: int = 2,
    prior_pieces: float = 10_000,
) -> DataFrame:
    """Score every text after training on the rows where `held_out` is false or null.

    ASCII letters are lowercased. Each text is split into words on ASCII whitespace, followed by one end-of-text
    token. The vocabulary of `model` is fixed, but its probabilities are adapted to the training texts in
    `passes` iterations of expectation maximization, using the original probabilities as a prior with
    `prior_pieces` pseudocounts. Returns for each row `doc_id`, `held_out` and:

    * `score`: the log10 probability of its tokens, marginalized over all segmentations into pieces.
    * `base_score`: their log10 probability under a word-level unigram model with add-one smoothing.
    * `n_tokens`, `n_known` (those seen in training) and `train_tokens` (the size of the training set).

    A null or empty text has only the end-of-text token. Rows with a null id and duplicate rows are counted and
    scored like any other. With no training rows, `model` is used as given and `base_score` is 0. Other columns
    are ignored, and empty input produces empty output. Runtime is linear in the length of a text or word.
    """
    corpus = texts(documents, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    partial_counts = map_blocks(
        corpus,
        _count_tokens,
        "text string, trained bigint, seen bigint",
        2 * BLOCK_BYTES,
    )
    counts = materialize(
        partial_counts.groupBy("text").agg(
            F.sum("trained").alias("trained"), F.sum("seen").alias("seen")
        )
    )
    buckets = _collect_frequency_buckets(counts)
    train_tokens = sum(bucket.tokens for bucket in buckets)
    train_vocab_size = sum(bucket.words for bucket in buckets)

    adapted_model = model
    for _ in range(passes):
        adapted_model = model.updated(
            _expected_counts(counts, adapted_model), prior_pieces
        )
    vocabulary = materialize(_with_score_terms(counts, adapted_model))

    term_sums = _sum_score_terms(corpus, vocabulary, _common_token_threshold(buckets))
    return term_sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_count")
            - F.col("n_tokens") * math.log10(train_tokens + train_vocab_size + 1)
        ).alias("base_score"),
        F.col("log_marginal").alias("score"),
    )


def _tokenize_block(block: pa.RecordBatch) -> tuple[TokenizedTexts, pa.Array]:
    """Return the block's tokenized texts and its distinct tokens, with `END_OF_TEXT` last."""
    words = TokenizedTexts.of(pc.ascii_lower(block["text"]))
    return words, pa.concat_arrays(
        [words.vocabulary, pa.array([END_OF_TEXT], words.vocabulary.type)]
    )


def _count_tokens(block: pa.RecordBatch) -> Columns:
    words, tokens = _tokenize_block(block)
    is_train = ~np.asarray(block["held_out"])
    train_counts = np.bincount(
        words.codes[is_train[words.owners]], minlength=len(tokens)
    )
    total_counts = np.bincount(words.codes, minlength=len(tokens))
    train_counts[-1], total_counts[-1] = is_train.sum(), len(block)
    return tokens, train_counts, total_counts


def _collect_frequency_buckets(counts: DataFrame) -> list[Row]:
    """Collect token totals for at most 256 log-scale frequency buckets, most frequent first."""
    buckets = counts.groupBy(F.floor(4 * F.log2("seen"))).agg(
        F.max("seen").alias("most_seen"),
        F.sum(F.octet_length("text") + 8 * len(_TERMS) + 4).alias("bytes"),
        F.sum("trained").alias("tokens"),
        F.count_if(F.col("trained") > 0).alias("words"),
    )
    return sorted(buckets.collect(), key=lambda bucket: -bucket.most_seen)


def _common_token_threshold(buckets: list[Row]) -> int:
    """Return a frequency threshold such that all tokens at or above it together fit in `COMMON_WORD_BYTES`."""
    total_bytes = 0
    for bucket in buckets:
        total_bytes += bucket.bytes
        if total_bytes > COMMON_WORD_BYTES:
            return bucket.most_seen + 1
    return 0


def _expected_counts(counts: DataFrame, model: PieceModel) -> np.ndarray:
    broadcast_model = counts.sparkSession.sparkContext.broadcast(model)

    def run_e_step(block: pa.RecordBatch) -> Columns:
        piece_counts = broadcast_model.value.expected_counts(
            block["text"], block["trained"].to_numpy()
        )
        return np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]

    partial_counts = map_blocks(
        counts.where(F.col("trained") > 0), run_e_step, "piece int, uses double"
    )
    piece_totals = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        piece_totals["piece"].to_numpy(),
        piece_totals["uses"].to_numpy(),
        len(model.log_probabilities),
    )


def _with_score_terms(counts: DataFrame, model: PieceModel) -> DataFrame:
    """Compute each distinct token's per-occurrence contribution to a document's `_TERMS`."""
    broadcast_model = counts.sparkSession.sparkContext.broadcast(model)

    def score_block(block: pa.RecordBatch) -> Columns:
        train_counts = block["trained"].to_numpy()
        marginals = broadcast_model.value.log_marginals(block["text"]) / math.log(10)
        return (
            block["text"],
            block["seen"],
            (train_counts > 0).astype(float),
            np.log10(train_counts + 1),
            marginals,
        )

    return map_blocks(
        counts,
        score_block,
        "token string, seen bigint, " + ", ".join(f"{term} double" for term in _TERMS),
    )


def _sum_score_terms(
    corpus: DataFrame, vocabulary: DataFrame, min_common_frequency: int
) -> DataFrame:
    """Sum `_TERMS` per row. Common tokens use a broadcast lookup, so the join has no hot keys to skew it."""
    common_vocabulary = (
        vocabulary.where(F.col("seen") >= min_common_frequency).drop("seen").toArrow()
    )
    # Append a column of zeros so that index -1, a token missing from the lookup, contributes nothing.
    common_terms = np.pad(
        [common_vocabulary[term].to_numpy() for term in _TERMS], ((0, 0), (0, 1))
    )
    broadcast_lookup = corpus.sparkSession.sparkContext.broadcast(
        (common_vocabulary["token"].combine_chunks(), common_terms)
    )

    def sum_common_terms(block: pa.RecordBatch) -> Columns:
        common_tokens, terms = broadcast_lookup.value
        words, tokens = _tokenize_block(block)
        indices = lookup_indices(common_tokens, tokens)
        is_rare = (indices < 0)[words.codes]
        rare_codes = words.codes[is_rare]
        lengths = np.bincount(words.owners[is_rare], minlength=len(block))
        if indices[-1] < 0:
            rare_codes = np.insert(rare_codes, np.cumsum(lengths), len(tokens) - 1)
            lengths = lengths + 1
        sums = [words.sums(values) + values[-1] for values in terms[:, indices]]
        rare_tokens = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), tokens.take(rare_codes)
        )
        return (
            block["doc"].field("doc_id"),
            block["held_out"],
            words.counts + 1,
            rare_tokens,
            *sums,
        )

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, rare array<string>, "
    partial_sums = map_blocks(
        corpus,
        sum_common_terms,
        schema + ", ".join(f"{term} double" for term in _TERMS),
        2 * BLOCK_BYTES,
    )
    partial_sums = materialize(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )

    rare_occurrences = partial_sums.select("row", F.explode("rare").alias("token"))
    rare_occurrences = rare_occurrences.join(
        vocabulary.where(F.col("seen") < min_common_frequency), "token"
    )
    rare_sums = rare_occurrences.groupBy("row").agg(
        *(F.sum(term).alias(f"rare_{term}") for term in _TERMS)
    )
    totals = {
        term: F.col(term) + F.coalesce(f"rare_{term}", F.lit(0.0)) for term in _TERMS
    }
    return partial_sums.drop("rare").join(rare_sums, "row", "left").withColumns(totals)
