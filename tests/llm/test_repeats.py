"""Tests for the run-length index and substring deduplication, checked against brute-force implementations."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import repeats
from ledgersift.llm.arrays import lengths_to_offsets
from ledgersift.llm.queries import repeated_strings
from ledgersift.llm.repeats import remove_repeats
from ledgersift.llm.run_index import RunLengthIndex, build_suffix_array
from ledgersift.llm.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_documents, generate_text
from tests.settings import changed_settings


def brute_force_remove_repeats(rows, window):
    """Return `(doc_id, n_bytes, removed, kept)` per row, finding repeats with a set of all previously seen windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                is_removed[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        removed_runs = [
            list(offsets)
            for removed, offsets in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [(offsets[0], offsets[-1] + 1) for offsets in removed_runs],
            kept_bytes,
        )
    return [results[row] for row in rows]


@given(st.lists(st.sampled_from([1, 2, 3, 900]), max_size=60))
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.text("bcd", max_size=60),
    st.lists(st.text("abbccde", max_size=30), min_size=1, max_size=4),
)
def test_matching_statistics_return_longest_match_lengths(text, random_patterns):
    patterns = [*random_patterns, text[3:20] + text[:9]]
    index = RunLengthIndex(np.array(list(text.encode()), np.int64))
    concatenated = np.array(list("".join(patterns).encode()), np.int64)
    expected = [
        max(
            end - start
            for end in range(start, len(pattern) + 1)
            if pattern[start:end] in text
        )
        for pattern in patterns
        for start in range(len(pattern))
    ]
    assert (
        index.matching_statistics(
            concatenated, lengths_to_offsets(list(map(len, patterns)))
        ).tolist()
        == expected
    )


def test_run_count_stays_nearly_constant_for_repeated_text():
    text = np.array(list(generate_text(1, 200).encode()))
    assert (
        RunLengthIndex(np.tile(text, 30)).run_count
        <= RunLengthIndex(text).run_count + 5
    )


def test_match_length_threshold_is_exact(spark):
    shared = generate_text(1, 60).encode("ascii", "ignore").decode()[:100]
    rows = [
        (5, f"<{shared}>"),
        (3, f"[{shared}]"),
        (4, f"({shared[:99]})"),
        (1, shared[:50]),
        (2, shared[50:]),
    ]
    rows += [(6, "z" * 101), *make_edge_case_documents(100)]
    result = remove_repeats(documents(spark, rows)).collect()
    assert {row.doc_id: bytes(row.kept) for row in result if row.removed} == {
        5: b"<>",
        6: b"z",
        105: b"y",
    }
    assert_same_rows(
        [(*row[:3], bytes(row.kept)) for row in result],
        brute_force_remove_repeats(rows, 100),
    )


@pytest.mark.parametrize(
    "window, indexed_phrases",
    [(100, repeats.INDEXED_PHRASES), (12, 1_000), (12, 6), (1, 6)],
)
def test_removal_matches_brute_force_across_window_and_index_sizes(
    spark, monkeypatch, window, indexed_phrases
):
    monkeypatch.setattr(repeats, "INDEXED_PHRASES", indexed_phrases)
    monkeypatch.setattr(repeats, "SAMPLED_SHARE", 0.5)
    rng = random.Random(window)
    source = generate_text(2, 150)
    rows = []
    for doc_id in rng.sample(range(1_000), 120):
        starts = [rng.randrange(len(source)) for _ in range(4)]
        fragments = [
            source[start : start + rng.randrange(3 * window)] for start in starts
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    [*fragments, *rng.choices("ab", k=40), "né" * rng.randrange(window)]
                ),
            )
        )
    rows += [*rows[:3], (None, rows[5][1]), (2_000, rows[6][1])]
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert_same_rows(
            remove_repeats(documents(spark, rows), window),
            brute_force_remove_repeats(rows, window),
        )


def test_query_matches_brute_force(spark, small_warehouse):
    rows = [
        (row.doc_id, row.text)
        for row in read_table(spark, small_warehouse, "documents").collect()
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_remove_repeats(rows, 100)
    ]
    result_df = repeated_strings(spark, small_warehouse)
    assert [dtype for _, dtype in result_df.dtypes] == [*["bigint"] * 4, "string"]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_corpus_without_full_window_is_unchanged(spark, rows):
    assert_same_rows(
        remove_repeats(documents(spark, rows)), brute_force_remove_repeats(rows, 100)
    )
