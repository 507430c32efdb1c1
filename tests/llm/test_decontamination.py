"""Tests for benchmark decontamination, checked against a full edit distance matrix."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgersift.llm.cgk import (
    ItemIndex,
    RandomWalks,
    find_closest_match,
    hash_normalized_words,
)
from ledgersift.llm.decontamination import Decontaminator
from ledgersift.llm.queries import benchmark_contamination
from ledgersift.llm.tables import SCHEMAS, read_table
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def substring_edit_distance(item, text):
    """Return the minimum edit distance from `item` to any substring of `text`, and the first best match's end."""
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_word != item_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(item, num_edits, rng):
    edited = list(item)
    for pos in sorted(rng.sample(range(len(item)), num_edits), reverse=True):
        edited[pos : pos + 1] = rng.choice([[], ["other"], ["extra", edited[pos]]])
    return edited


def benchmark(spark, items):
    return with_conflicting_columns(spark.createDataFrame(items, SCHEMAS["benchmark"]))


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert find_closest_match(item, text) == substring_edit_distance(item, text)


@pytest.mark.parametrize("shortest, longest", [(5, 14), (15, 64), (65, 220)])
def test_meets_recall_target_at_max_edit_distance(shortest, longest):
    rng = random.Random(shortest)
    items = [words(seed, rng.randint(shortest, longest)) for seed in range(150)]
    index = ItemIndex(
        pa.array(map(" ".join, items)), max_edit_share=0.2, recall=0.99, min_words=5
    )
    for extra_edits, min_matches in ((0, 146), (2, 0)):
        texts = [
            words(1_000 + i, i % 30)
            + apply_random_edits(item, len(item) // 5 + extra_edits, rng)
            + words(999, i % 4)
            for i, item in enumerate(items)
        ]
        matches = list(index.matches(pa.array(map(" ".join, texts))))
        assert len(matches) >= min_matches
        for text_idx, item_idx, edits, end in matches:
            assert edits <= len(items[item_idx]) // 5 and (
                edits,
                end,
            ) == substring_edit_distance(items[item_idx], texts[text_idx])


def test_many_items_with_common_words_produce_few_candidates():
    rng = random.Random(0)
    vocabulary = words(0, 2_000)
    zipf_weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    items, texts = (
        [" ".join(rng.choices(vocabulary, zipf_weights, k=size)) for _ in range(count)]
        for count, size in ((4_000, 30), (50, 500))
    )
    index = ItemIndex(pa.array(items), max_edit_share=0.2, recall=0.99, min_words=5)
    batch = pa.array(f"{text} {item}" for text, item in zip(texts, items))
    assert sorted(index.matches(batch)) == [(i, i, 0, 530) for i in range(50)]
    assert len(index._candidates(*hash_normalized_words(batch))) <= 3 * len(texts)


def test_long_item_bigrams_do_not_trigger_window_embedding_for_short_items(monkeypatch):
    items = [[f"w{size}x{pos}" for pos in range(size)] for size in range(5, 65)]
    index = ItemIndex(
        pa.array(map(" ".join, items)), max_edit_share=0.2, recall=0.99, min_words=5
    )
    monkeypatch.setattr(
        RandomWalks,
        "keys",
        lambda *_: pytest.fail("No window of these texts can be a match."),
    )
    assert (
        list(
            index.matches(
                pa.array(" ".join(item[:6]) for item in items if len(item) >= 15)
            )
        )
        == []
    )


@pytest.mark.parametrize("share", [0, 0.2, 0.3])
def test_matches_text_identical_to_short_item(share):
    items = [generate_text(size, size) for size in range(2, 12)]
    index = ItemIndex(pa.array(items), max_edit_share=share, recall=0.9, min_words=2)
    for i, item in enumerate(items):
        assert (0, i, 0, i + 2) in index.matches(pa.array([item]))


@pytest.mark.parametrize("shard_bytes", [Decontaminator.shard_bytes, 6_000])
def test_report_handles_edge_case_documents_and_items(spark, shard_bytes):
    first_item = generate_text(1, 20)
    second_item = generate_text(2, 40)
    long_item = generate_text(3, 2_000)
    cjk_item = "春夏秋冬東西南北"
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, long_item),
        (4, cjk_item),
        (5, None),
        (6, ""),
        (7, "x"),
    ]
    leaks = [
        (1, first_item, [1], 0),
        (1, first_item, [1], 0),
        (
            None,
            f"{generate_text(4, 30_000)} “{first_item.upper().replace(' ', ', ')}”",
            [1],
            0,
        ),
        (2, f"{first_item} {second_item}", [None, 1], 0),
        (3, " ".join(["changed", *words(3, 2_000)[1:]]), [3], 1),
        (4, f"前{cjk_item}。", [4], 0),
    ]
    clean_rows = [
        (5, generate_text(1, 10)),
        (6, " ".join(words(1, 20)[10:])),
        *make_edge_case_documents(100),
    ]
    corpus_df = documents(spark, [leak[:2] for leak in leaks] + clean_rows)
    expected = [(doc_id, True, item_ids, edits) for doc_id, _, item_ids, edits in leaks]
    expected += [(doc_id, False, [], None) for doc_id, _ in clean_rows]
    assert_same_rows(
        Decontaminator(shard_bytes=shard_bytes).report(
            corpus_df, benchmark(spark, items)
        ),
        expected,
    )


def test_drops_only_contaminated_row_when_doc_id_is_shared(spark):
    corpus_df = documents(
        spark, [(1, "so " + generate_text(1, 20)), (1, "clean"), (2, None)]
    )
    benchmark_df = benchmark(spark, [(9, generate_text(1, 20))])
    assert_same_rows(
        Decontaminator().leaks(corpus_df, benchmark_df), [(1, 9, False, 0, 21)]
    )
    assert_same_rows(
        Decontaminator().drop_contaminated(corpus_df, benchmark_df),
        documents(spark, [(1, "clean"), (2, None)]),
    )


def test_flags_long_item_line_but_not_short_line(spark):
    question = generate_text(1, 12)
    hint = generate_text(2, 7)
    answer = generate_text(3, 20)
    corpus_df = documents(
        spark, [(1, f"{question} {hint} also {answer}"), (2, question), (3, hint)]
    )
    leaks_df = Decontaminator().leaks(
        corpus_df, benchmark(spark, [(9, f"{question}\n{hint}\n{answer}")])
    )
    assert_same_rows(leaks_df, [(1, 9, False, 1, 40), (2, 9, True, 0, 12)])


def test_flags_excerpt_of_long_item(spark):
    item = [f"w{pos}" for pos in range(200)]
    texts = [
        item,
        item[:150],
        words(1, 500) + item[100:120] + ["other"] + item[121:150],
        item[50:70],
    ]
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    leaks_df = Decontaminator().leaks(
        corpus_df, benchmark(spark, [(9, " ".join(item))])
    )
    assert_same_rows(
        leaks_df, [(0, 9, False, 0, 200), (1, 9, True, 0, 50), (2, 9, True, 1, 550)]
    )


def test_flags_excerpt_spanning_a_segment_at_any_offset():
    item = words(1, 640)
    index = ItemIndex(
        pa.array([" ".join(item)]), max_edit_share=0.2, recall=0.99, min_words=5
    )
    texts = [
        " ".join(words(2, start % 90) + item[start : start + 127])
        for start in range(640 - 126)
    ]
    assert sorted(leak[:4] for leak in index.leaks(pa.array(texts))) == [
        (i, 0, True, 0) for i in range(len(texts))
    ]


def test_empty_tables(spark):
    assert (
        Decontaminator()
        .report(documents(spark, []), benchmark(spark, [(1, generate_text(1, 9))]))
        .collect()
        == []
    )
    report_df = Decontaminator().report(
        documents(spark, [(1, generate_text(1, 9))]), benchmark(spark, [])
    )
    assert_same_rows(report_df, [(1, False, [], None)])


def test_query_finds_all_verbatim_matches(spark, medium_warehouse):
    items = read_table(spark, medium_warehouse, "benchmark").collect()
    corpus = read_table(spark, medium_warehouse, "documents").collect()
    verbatim = {
        (row.doc_id, item.item_id)
        for row in corpus
        for item in items
        if item.text in row.text
    }
    report = benchmark_contamination(spark, medium_warehouse).collect()
    matches = {(row.doc_id, item_id) for row in report for item_id in row.item_ids}
    assert verbatim and verbatim <= matches and len(matches) <= 1.2 * len(verbatim)
