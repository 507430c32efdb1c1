"""Tests for line template mining, using hand-computed cases and a pure Python reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgersift.llm import line_templates
from ledgersift.llm.line_templates import WILDCARD, TemplateTree
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_documents, generate_text
from tests.measuring import measured
from tests.settings import NO_BROADCASTS, changed_settings


def shape_of(line):
    tokens = re.findall(r"\S+", line, re.ASCII)
    masked = [WILDCARD if re.search("[0-9]", token) else token for token in tokens]
    return tuple(tokens if set(masked) == {WILDCARD} else masked)


def find_recurring_shapes(shapes, texts_by_shape, tree):
    """Return a leaf's `shapes` that lie on a recurring branch, recounting the remainder until none are found."""
    support = Counter(
        field
        for shape in shapes
        for field in enumerate(shape)
        for _ in texts_by_shape[shape]
    )
    branches = defaultdict(set)
    for shape in shapes:
        min_fields = max(2, math.ceil(tree.similarity * len(shape)) - tree.depth)
        frequent_fields = [
            field
            for field in list(enumerate(shape))[tree.depth :]
            if support[field] >= tree.min_documents
        ]
        if len(frequent_fields) >= min_fields:
            for ordered_fields in (
                frequent_fields,
                sorted(frequent_fields, key=support.get),
            ):
                branches[frozenset(ordered_fields[:min_fields])].add(shape)
                branches[frozenset(ordered_fields[-min_fields:])].add(shape)
    recurring = set()
    for branch_shapes in branches.values():
        if (
            len(set().union(*map(texts_by_shape.get, branch_shapes)))
            >= tree.min_documents
        ):
            recurring |= branch_shapes
    return recurring and recurring | find_recurring_shapes(
        shapes - recurring, texts_by_shape, tree
    )


def brute_force_remove_templates(rows, tree):
    texts_by_shape = defaultdict(set)
    leaves = defaultdict(list)
    texts_by_template = defaultdict(set)
    for _, text in rows:
        for shape in filter(None, map(shape_of, (text or "").split("\n"))):
            texts_by_shape[shape].add(text)
    for shape in texts_by_shape:
        leaves[len(shape), shape[: tree.depth]].append(shape)
    templates = {}
    for shapes in leaves.values():
        support = Counter(
            field
            for shape in shapes
            for field in enumerate(shape)
            for _ in texts_by_shape[shape]
        )
        min_support = max(
            tree.min_documents,
            tree.fixed_share * sum(len(texts_by_shape[shape]) for shape in shapes),
        )
        for shape in shapes:
            fixed_mask = [support[field] >= min_support for field in enumerate(shape)]
            is_similar = sum(fixed_mask) >= max(
                tree.depth + 2, tree.similarity * len(shape)
            )
            templates[shape] = tuple(
                token if is_fixed or not is_similar else WILDCARD
                for token, is_fixed in zip(shape, fixed_mask)
            )
            texts_by_template[templates[shape]] |= texts_by_shape[shape]
    recurring = {
        shape
        for shape in texts_by_shape
        if len(texts_by_template[templates[shape]]) >= tree.min_documents
    }
    for shapes in leaves.values():
        digit_free_shapes = {
            shape for shape in shapes if not re.search("[0-9]", "".join(shape))
        }
        recurring |= find_recurring_shapes(
            digit_free_shapes - recurring, texts_by_shape, tree
        )
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        drop_mask = [shape_of(line) in recurring for line in lines]
        cleaned_text = text and "\n".join(
            line for line, dropped in zip(lines, drop_mask) if not dropped
        )
        yield doc_id, len(lines), [
            i for i, dropped in enumerate(drop_mask) if dropped
        ], cleaned_text


def page(page_number):
    """Return unique body text surrounded by boilerplate lines with a varying author and page number."""
    lines = [
        f"Posted by {'author' * (page_number + 1)} in the forum",
        generate_text(page_number, 12),
        "",
        f"Page  {page_number} of 99\r",
    ]
    return "\n".join(lines)


def test_variable_fields_are_generalized(spark):
    corpus_df = documents(spark, [(i, page(i)) for i in range(5)])
    expected = [("Posted by <*> in the forum", 5, 5), ("Page <*> of <*>", 5, 5)]
    assert_same_rows(TemplateTree().templates(corpus_df), expected)


def name(number):
    """Return a synthetic, digit-free name that is unique to `number`."""
    return "".join(chr(ord("k") + int(digit)) for digit in str(number)).title()


@pytest.mark.parametrize("keep_first", [False, True])
def test_detects_template_alongside_high_frequency_line(spark, keep_first):
    lines = [f"Posted by {name(i)} in the forum" for i in range(100)] + [
        "Posted by staff on our blog"
    ] * 401
    rows = [
        (doc_id, f"{line}\n{name(doc_id)}")
        for doc_id, line in enumerate([*lines, "Posted by someone on a whim"])
    ]
    cleaned_df = TemplateTree(keep_first=keep_first).clean_texts(documents(spark, rows))
    unchanged_ids = {0, 100, 501} if keep_first else {501}
    expected = [
        (doc_id, text if doc_id in unchanged_ids else name(doc_id))
        for doc_id, text in rows
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("count", [6, 40])
def test_detects_many_templates_in_one_leaf(spark, count):
    # Synthetic log lines, with the name's position varying by template.
    messages = [
        [f"{word}{name(template_id)}" for word in ("did", "thing", "at", "place")]
        for template_id in range(count)
    ]
    messages = [
        " ".join([*words[: template_id % 5], WILDCARD, *words[template_id % 5 :]])
        for template_id, words in enumerate(messages)
    ]
    rows = [
        (
            doc_id,
            f"2020-01-01 10:00 {messages[doc_id // 10]}".replace(
                WILDCARD, name(doc_id)
            ),
        )
        for doc_id in range(10 * count)
    ]
    expected = [(f"<*> <*> {message}", 10, 10) for message in messages]
    assert_same_rows(TemplateTree().templates(documents(spark, rows)), expected)


def test_detects_templates_when_variables_are_more_frequent_than_fixed_tokens(spark):
    # Synthetic log lines.
    messages = [
        f"{WILDCARD} did{name(template_id)} {WILDCARD} at{name(template_id)}"
        for template_id in range(30)
    ]
    lines = [
        f"1 2 {message}".replace(WILDCARD, name(user_id))
        for message in messages
        for user_id in range(6)
    ]
    cleaned_df = TemplateTree().clean_texts(documents(spark, enumerate(lines)))
    assert {row.text for row in cleaned_df.collect()} == {""}


def test_cleaned_texts_match_brute_force(spark, assert_native):
    rng, tree = random.Random(1), TemplateTree()

    def generate_line():
        prefix = rng.choice(["a b", "a c", "v1 b", "7 8", ""])
        tokens = [
            rng.choice([*"dddde", "x9", generate_text(rng.randrange(99), 1)])
            for _ in range(rng.randrange(7))
        ]
        return " ".join([prefix, *tokens])

    rows = [
        (i, "\n".join(generate_line() for _ in range(rng.randint(1, 6))))
        for i in range(300)
    ]
    rows += [(400 + i, "copies of\none text") for i in range(9)]
    rows += [
        (500, "within one text\n" * 9),
        (501, "a b\nown\n" * 20_000),
        (None, "a b"),
        *make_edge_case_documents(600),
    ]
    cleaned_df = tree.clean_texts(documents(spark, rows))
    assert_native(cleaned_df)
    result = cleaned_df.collect()
    assert_same_rows(result, brute_force_remove_templates(rows, tree))
    dropped_counts = {row.doc_id: len(row.dropped_lines) for row in result}
    assert (dropped_counts[400], dropped_counts[500], dropped_counts[501]) == (
        0,
        0,
        20_000,
    )


def test_lines_sharing_only_a_prefix_avoid_per_token_shuffle(spark):
    num_lines, num_tokens = 300, 200
    rows = [
        (
            i,
            " ".join(
                [
                    "About",
                    name(i % 20),
                    *(name(i * num_tokens + pos) for pos in range(num_tokens)),
                ]
            ),
        )
        for i in range(num_lines)
    ]
    with changed_settings(spark, NO_BROADCASTS), measured(spark) as metrics:
        cleaned_rows = (
            TemplateTree()
            .clean_texts(documents(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
    assert_same_rows(cleaned_rows, rows)
    assert sum(metrics.shuffled) < num_lines * num_tokens / 5


@pytest.mark.parametrize("heavy_rows", [1, 20])
def test_skewed_leaves_match_brute_force(spark, monkeypatch, heavy_rows):
    monkeypatch.setattr(line_templates, "HEAVY_ROWS", heavy_rows)
    rng, tree = random.Random(2), TemplateTree()

    def generate_line():
        tokens = [
            rng.choice([*"dde", name(rng.randrange(6)), name(rng.randrange(99))])
            for _ in range(6)
        ]
        return " ".join(
            [rng.choice(["a b"] * 9 + ["a c"]), *tokens[: rng.randrange(7)]]
        )

    rows = [(i, f"{generate_line()}\n{generate_line()}") for i in range(200)]
    assert_same_rows(
        tree.clean_texts(documents(spark, rows)).collect(),
        brute_force_remove_templates(rows, tree),
    )


def test_keep_first_preserves_first_text_and_input_columns(spark):
    def make_df(rows):
        return documents(spark, rows).withColumn("n_chars", F.length("text"))

    unchanged_rows = [
        (0, page(0)),
        (9, page(0)),
        (10, None),
        (11, "Posted by someone on a whim"),
    ]
    cleaned_df = TemplateTree(keep_first=True).drop_lines(
        make_df(unchanged_rows + [(i, page(i)) for i in range(1, 5)])
    )
    expected_df = make_df(
        unchanged_rows + [(i, generate_text(i, 12) + "\n") for i in range(1, 5)]
    )
    assert cleaned_df.dtypes == expected_df.dtypes
    assert_same_rows(cleaned_df, expected_df)


def test_empty_input_returns_no_rows(spark):
    assert TemplateTree().clean_texts(documents(spark, [])).collect() == []
