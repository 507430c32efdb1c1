"""Tests for tokenization and sequence packing, checked against the reference tokenizer and a brute-force search."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgersift.llm import tokenizing
from ledgersift.llm.packing import assemble_sequences, plan_bins, pack_pieces
from ledgersift.llm.queries import PACKING_TOKENIZER, packing_manifest
from ledgersift.llm.tokenizing import (
    Encoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\xa0",
        "\x1c",
        "'s",
        "İ",
        "Σ",
        "e",
        "́",
        "̈́",
        "1",
        ".",
        "<|endoftext|>",
    ]
)


def load_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def count_tokens_per_sequence(pieces):
    """Return the token count of each sequence, asserting that its pieces have no gaps or overlaps."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return list(token_counts.values())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2_000)
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))
    tokenize = load_reference_tokenizer(name)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(tokenize, texts)
        )

    assert_matches_reference()


@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_contains_longest_remaining_piece_with_minimum_slack(lengths):
    remaining = Counter(lengths)
    for bin_contents, num_bins in plan_bins(Counter(lengths), 20):
        for _ in range(num_bins):
            *others, longest = sorted(remaining.elements())
            totals = {
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            }
            assert bin_contents <= remaining and bin_contents[longest]
            assert sum(bin_contents.elements()) == max(
                total for total in totals if total <= 20
            )
            remaining -= bin_contents
    assert not remaining


def test_minimum_slack_uses_fewer_bins_than_first_fit_decreasing():
    assert list(plan_bins({3: 2, 2: 4}, 7)) == [(Counter({3: 1, 2: 2}), 2)]


@pytest.mark.parametrize("most_words", [400, 900])
def test_manifest_matches_tokenizer_and_minimizes_sequence_count(spark, most_words):
    rng = random.Random(1)
    tokenize = load_reference_tokenizer(PACKING_TOKENIZER)
    rows = [
        (i, generate_text(i, rng.randint(1, most_words))) for i in range(150)
    ] + make_edge_case_documents(200)
    rows += [(300, "a " * 2_047), (301, "a " * 2_048)]
    manifest_df = packing_manifest(documents(spark, rows))
    assert manifest_df.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>"
    )
    pieces, expected = manifest_df.collect(), []
    for doc_id, text in rows:
        ids = [*tokenize(text), 0]
        for start in range(0, len(ids), 2_048):
            piece_ids = ids[start : start + 2_048]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_ids)}I", *piece_ids))
            expected.append((doc_id, start // 2_048, start, len(piece_ids), checksum))
    assert_same_rows([piece[:5] for piece in pieces], expected)
    token_counts = count_tokens_per_sequence(pieces)
    min_sequences = max(
        -(-sum(token_counts) // 2_048), sum(piece.length > 1_024 for piece in pieces)
    )
    assert max(token_counts) <= 2_048 and len(token_counts) == min_sequences


def test_document_tokens_round_trip_through_assembled_sequences(spark):
    rows = [(i, generate_text(i, i)) for i in range(30)]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER), 16, end_id=7
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(pack_pieces(pieces_df, 16)).collect():
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.piece] = struct.unpack_from(
                f"<{piece.length}I", sequence.ids, 4 * piece.offset
            )
    tokenize = load_reference_tokenizer(PACKING_TOKENIZER)
    for doc_id, text in rows:
        assert [
            token for _, ids in sorted(pieces_by_doc[doc_id].items()) for token in ids
        ] == [*tokenize(text), 7]


def test_packing_preserves_duplicate_rows_and_input_columns(spark):
    duplicates_df = (
        with_conflicting_columns(spark.range(999).drop("id"))
        .drop("length")
        .selectExpr("*", "3 AS length")
    )
    pieces = pack_pieces(duplicates_df, 10).collect()
    assert count_tokens_per_sequence(pieces) == [9] * 333
    assert {(piece.piece, piece["a.b"]) for piece in pieces} == {
        ("own piece", "own a.b")
    }


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 to 10"):
        pack_pieces(spark.createDataFrame([(4,), (length,)], "length int"), 10)


def test_empty_input_returns_no_pieces(spark):
    assert packing_manifest(documents(spark, [])).collect() == []
