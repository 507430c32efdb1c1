"""Tests for PII detection, checked against Python's `re` module. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from ledgersift.llm import personal_data
from ledgersift.llm.personal_data import DISCOVERED, PiiDetector
from ledgersift.llm.queries import personal_data_spans
from ledgersift.llm.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_documents, generate_text


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def discover_span_texts(spark, sentences, detector=PiiDetector(), seeds=None):
    texts = [
        f"{generate_text(i, 5)} {sentence} {generate_text(-i - 500, 5)}"
        for i, sentence in enumerate(sentences)
    ]
    rows = detector.find(documents(spark, enumerate(texts)), seeds).collect()
    discovered_spans = [
        (row.doc_id, span)
        for row in rows
        for span in row.spans
        if span.kind == DISCOVERED
    ]
    return sorted(
        texts[doc_id][span.start : span.end] for doc_id, span in discovered_spans
    )


def test_rules_match_reference_regexes(spark, assert_native):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        "+",
        "_",
        " ",
        "(",
        "é",
        "\N{GRINNING FACE}",
        "\n",
        "x",
        "1",
        "256",
        "0000255",
    ]
    fragments += [
        "1.2.3.4",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (202) 555-0100",
        "00000000000000",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 14)))) for i in range(1_500)
    ]
    rows += [
        (2_000, "1 " * 40_000),
        (2_001, "a@b" + ".c" * 40_000),
        (2_002, "é 1.2.3.4, " * 5_000),
    ]
    rows += [
        *rows[:50],
        (None, "a@b.c"),
        (7, "other d@e.f"),
        *make_edge_case_documents(3_000),
    ]

    spans_df = PiiDetector().find(documents(spark, rows))
    assert_native(spans_df)
    result = spans_df.collect()
    rule_matches = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != DISCOVERED])
        for row in result
    ]
    assert_same_rows(
        rule_matches, [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    )


def test_confidence_propagates_from_seeds_across_iterations(spark, monkeypatch):
    handles = [f"handle_{i}" for i in range(3)]
    member_ids = ["KX-90211", "555 0142 889"]
    sentences = [
        f"Reach me: {value}"
        for value in [*(f"user{n}@example.com" for n in range(5)), *handles]
    ]
    sentences += [f"{value} logged in" for value in handles + member_ids]
    sentences += ["a stray handle_0", "order number 77-123456"]
    assert discover_span_texts(spark, sentences) == sorted(
        [*handles * 2, "handle_0", *member_ids]
    )

    monkeypatch.setattr(personal_data, "BROADCAST_PAIRS", 0)
    assert discover_span_texts(spark, sentences, PiiDetector(iterations=1)) == sorted(
        [*handles * 2, "handle_0"]
    )


def test_low_precision_and_low_support_patterns_are_rejected(spark):
    seeds = [f"user{i}@example.com" for i in range(4)]
    mostly_plain_words = [
        f"of the {value}" for value in [*seeds, "model_9000", *["garden"] * 20]
    ]
    mostly_unknown = [
        f"part number {value}" for value in [*seeds, *(f"P-1000{n}" for n in range(9))]
    ]
    single_repeated_seed = [
        f"write to {value}" for value in [*seeds[:1] * 9, "box_1234"]
    ]
    assert (
        discover_span_texts(
            spark, mostly_plain_words + mostly_unknown + single_repeated_seed
        )
        == []
    )


def test_custom_seeds_bootstrap_new_identifier_type(spark):
    values = [f"MRN-4400{i}" for i in range(5)]
    seeds = spark.createDataFrame(
        [(value,) for value in [*values[:3], None]], "value string"
    )
    assert (
        discover_span_texts(
            spark, [f"patient record {value}" for value in values], seeds=seeds
        )
        == values
    )


def test_query_counts_and_hashes_rule_matches(spark, medium_warehouse):
    expected = []
    for row in read_table(spark, medium_warehouse, "documents").collect():
        spans = find_reference_spans(row.text)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result_df = personal_data_spans(spark, medium_warehouse)
    assert [dtype for _, dtype in result_df.dtypes[:7]] == [
        *["bigint"] * 5,
        "string",
        "string",
    ]
    rule_matches = [
        (*row[:6], re.sub(f",?{DISCOVERED}[:0-9]+", "", row.spans).strip(","))
        for row in result_df.collect()
    ]
    assert_same_rows(rule_matches, expected)


def test_empty_input_returns_no_rows(spark):
    assert PiiDetector().find(documents(spark, [])).collect() == []
