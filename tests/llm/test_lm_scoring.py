"""Tests the subword lattice against exhaustive segmentation, and document scores against a Python reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgersift.llm import lm_scoring
from ledgersift.llm.lattice import NUM_CODE_POINTS, END, UNKNOWN, PieceModel
from ledgersift.llm.lm_scoring import score_documents
from ledgersift.llm.queries import SCORING_VOCABULARY, language_model_scores
from ledgersift.llm.tables import read_table
from ledgersift.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_documents, generate_text

PIECE_SCORES = {
    " ": -2.0,
    " a": -2.5,
    "a": -1.5,
    "b": -1.7,
    "ab": -2.2,
    "ba": -3.0,
    "aba": -3.5,
    "é": -4.0,
    "éb": -4.1,
}
MODEL = PieceModel.of(PIECE_SCORES)
PIECE_IDS = {
    piece: piece_id for piece_id, piece in enumerate(PIECE_SCORES, UNKNOWN + 1)
}


def enumerate_segmentations(text):
    """Return every segmentation of `text` as a `(probability, piece_ids)` pair."""
    if not text:
        return [(1.0, [])]
    prefixes = [
        (piece, PIECE_IDS[piece], 1) for piece in PIECE_SCORES if text.startswith(piece)
    ]
    if text[0] not in PIECE_SCORES:
        prefixes.append((text[0], UNKNOWN, NUM_CODE_POINTS))
    return [
        (
            math.exp(MODEL.log_probabilities[piece_id]) / num_choices * probability,
            [piece_id, *suffix_ids],
        )
        for piece, piece_id, num_choices in prefixes
        for probability, suffix_ids in enumerate_segmentations(text[len(piece) :])
    ]


def tokens(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


@settings(deadline=None)
@given(
    st.lists(st.text("abéz", min_size=1, max_size=7), min_size=1, max_size=5),
    st.sampled_from([1, 40]),
)
def test_forward_backward_sums_over_all_segmentations(words, copies):
    log_marginals = []
    counts = np.zeros(len(MODEL.log_probabilities))
    for word in words:
        segmentations = enumerate_segmentations(" " + word)
        total = sum(probability for probability, _ in segmentations)
        log_marginals.append(math.log(total))
        for probability, piece_ids in segmentations:
            np.add.at(counts, piece_ids, 2 * copies * probability / total)
    counts[END] = 2
    batch = pa.array([*words * copies, ""])
    assert MODEL.log_marginals(batch) == pytest.approx(
        [*log_marginals * copies, MODEL.log_probabilities[END]]
    )
    assert MODEL.expected_counts(batch, np.full(len(batch), 2)) == pytest.approx(counts)


@pytest.mark.parametrize("common_bytes", [0, 2_000, lm_scoring.COMMON_WORD_BYTES])
def test_scores_match_reference_across_common_word_limits(
    spark, monkeypatch, common_bytes
):
    monkeypatch.setattr(lm_scoring, "COMMON_WORD_BYTES", common_bytes)
    rows = [
        (i, generate_text(i, 30).title()) for i in range(20)
    ] + make_edge_case_documents(100)
    rows.append((30, "É é\x0bAB\x0cab\x1cab\xa0ab\r\n"))
    held_out_mask = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for (_, text), is_held_out in zip(rows, held_out_mask)
        if not is_held_out
        for token in tokens(text)
    )
    adapted_model = MODEL.updated(
        MODEL.expected_counts(pa.array(list(counts)), np.array(list(counts.values()))),
        50,
    )

    expected = []
    for (doc_id, text), is_held_out in zip(rows, held_out_mask):
        doc_tokens = tokens(text)
        baseline_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        score = float(
            adapted_model.log_marginals(pa.array(doc_tokens)).sum() / math.log(10)
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                counts.total(),
                baseline_score,
                score,
            )
        )
    scored_df = score_documents(
        documents(spark, rows),
        MODEL,
        F.col("doc_id") % 3 == 0,
        passes=1,
        prior_pieces=50,
    )
    assert_same_rows(scored_df, expected)


def test_vocabulary_adaptation_improves_held_out_likelihood(spark, small_warehouse):
    scored_df = language_model_scores(spark, small_warehouse)
    assert [dtype for _, dtype in scored_df.dtypes] == [
        "bigint",
        "boolean",
        *["bigint"] * 3,
        "double",
        "double",
    ]
    held_out_scores = {
        row.doc_id: row.score for row in scored_df.collect() if row.held_out
    }
    corpus = {
        row.doc_id: row.text
        for row in read_table(spark, small_warehouse, "documents").collect()
    }
    assert held_out_scores.keys() == {
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }

    base_model = PieceModel.from_sentencepiece(
        resolve_tokenizer_path(SCORING_VOCABULARY)
    )
    assert np.exp(base_model.log_probabilities).sum() == pytest.approx(1)
    held_out_tokens = pa.array(
        [token for doc_id in held_out_scores for token in tokens(corpus[doc_id])]
    )
    assert (
        0.8 * base_model.log_marginals(held_out_tokens).sum() / math.log(10)
        < sum(held_out_scores.values())
        < 0
    )


def test_uses_base_model_when_training_set_is_empty(spark):
    [row] = score_documents(documents(spark, [(1, "ab")]), MODEL, F.lit(True)).collect()
    assert row[:6] == (1, True, 2, 0, 0, 0.0)
    assert row.score == pytest.approx(
        MODEL.log_marginals(pa.array(["ab", ""])).sum() / math.log(10)
    )


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), MODEL, F.lit(False)).collect() == []
