"""Tests for the quality classifier on held-out labels and for site priors on hand-computed cases."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgersift.llm.classifier import NUM_STYLE_FEATURES, Classifier, term_density
from ledgersift.llm.quality import (
    drop_rejected,
    fit_quality_classifier,
    classify_documents,
    parse_host_and_path,
)
from ledgersift.llm.queries import document_site
from ledgersift.llm.tables import SCHEMAS, read_table
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

# Log odds of junk: 6 for the text "spam", 0 for the text "doubtful", and -6 for a text with neither word.
HANDCRAFTED_CLASSIFIER = Classifier(
    pa.array(["spam", "doubtful"]),
    {
        "junk": (
            -6 * np.eye(NUM_STYLE_FEATURES)[0],
            np.array([12, 6]) / term_density(1, 1),
        )
    },
)
NO_SITE_COLUMNS = "doc", "row"


def classify_borderline_texts(spark, sites):
    """Return the prediction for one borderline text per `(host, path, num_spam, num_good)` site."""
    rows = []
    for i, (host, path, num_spam, num_good) in enumerate(sites):
        rows += [
            (*doc, host, path)
            for doc in [
                (i, "doubtful"),
                *[(None, "spam")] * num_spam,
                *[(-1, "ok")] * num_good,
            ]
        ]
    corpus_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id int, text string, host string, path string")
    )
    predictions_df = classify_documents(
        corpus_df, HANDCRAFTED_CLASSIFIER, F.col("host"), F.col("path")
    )
    return predictions_df.where("doc_id >= 0").orderBy("doc_id").collect()


def test_site_priors_adjust_borderline_scores_by_strength_of_evidence(spark):
    sites = [
        ("bad", "a", 90, 10),
        ("bad", "b", 80, 20),
        ("bad", "new", 0, 0),
        ("thin", "a", 1, 0),
        ("new", "a", 0, 0),
    ]
    sites += [
        ("good", "a", 2, 98),
        ("good", "b", 3, 97),
        ("good", "forum", 60, 40),
        (None, None, 5, 195),
    ]
    bad, _, new_path, sparse, new_host, good, _, forum, unknown = predictions = (
        classify_borderline_texts(spark, sites)
    )

    assert bad.junk_site == pytest.approx(
        0.9, abs=0.02
    ) and unknown.junk_site == pytest.approx(0.025, abs=0.01)
    assert (
        bad.junk_site
        > new_path.junk_site
        > sparse.junk_site
        > new_host.junk_site
        > good.junk_site
    )
    assert new_host.junk_site == pytest.approx(
        245.5 / 710, abs=0.002
    ) and new_host.junk_risk == pytest.approx(0.5)
    assert [row.kept for row in (bad, new_path, forum, good, unknown)] == [
        False,
        False,
        False,
        True,
        True,
    ]
    for row in predictions:
        odds = (
            row.junk_site
            / (1 - row.junk_site)
            * (1 - new_host.junk_site)
            / new_host.junk_site
        )
        assert row.junk_risk == pytest.approx(odds / (1 + odds))


def test_site_priors_ignore_sampling_noise(spark):
    predictions = classify_borderline_texts(
        spark, [(f"host{i}", "a", 9 + i % 3, 40) for i in range(9)]
    )
    assert [row.junk_risk for row in predictions] == pytest.approx([0.5] * 9, abs=1e-3)


def test_accuracy_on_held_out_labels(spark, medium_warehouse):
    corpus_df, labels_df = (
        read_table(spark, medium_warehouse, name) for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.hash("doc_id"), 4) == 0
    classifier = fit_quality_classifier(corpus_df, labels_df.where(~is_held_out))
    rows = (
        classify_documents(corpus_df, classifier, *document_site())
        .join(labels_df.where(is_held_out), "doc_id")
        .collect()
    )

    assert (
        np.mean([(row.junk_risk > 0.5) == (row.quality == 0) for row in rows]) >= 0.97
    )
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) >= 0.95
    assert np.mean([row.toxic_risk > 0.5 for row in rows if row.toxic]) >= 0.7


def test_flags_unseen_insult_variants_but_not_single_insult_in_long_text(spark):
    def make_toxic_text(seed, num_words, suffixes):
        # The insults are synthetic.
        return " ".join(
            [generate_text(seed, num_words), *(f"grx{suffix}" for suffix in suffixes)]
        )

    texts = [generate_text(seed, 100) for seed in range(60)]
    texts += [
        make_toxic_text(seed, 97, range(3 * seed, 3 * seed + 3))
        for seed in range(60, 80)
    ]
    labels_df = spark.createDataFrame(
        [(i, 1, int(i >= 60)) for i in range(80)], SCHEMAS["labels"]
    )
    classifier = fit_quality_classifier(documents(spark, enumerate(texts)), labels_df)

    unseen = [
        make_toxic_text(90, 97, ["ling", "ish", "ery"]),
        make_toxic_text(91, 20_000, ["ish"] * 600),
    ]
    _, toxic_log_odds = classifier.log_odds(
        pa.array([*unseen, make_toxic_text(92, 20_000, [180]), generate_text(93, 100)])
    )
    assert list(toxic_log_odds > 0) == [True, True, False, False]


def test_handles_edge_case_documents_and_labels(spark):
    # The insult and the junk text are synthetic.
    texts = [generate_text(seed, 40) for seed in range(30)]
    texts += [generate_text(seed, 39) + " Gnarf!" for seed in range(30, 45)] + [
        f"BUY{seed}!! " * 40 for seed in range(15)
    ]
    labels = [(i, int(i < 45), int(30 <= i < 45)) for i in range(60) if i % 5]
    labels += [
        labels[0],
        (2, 0, None),
        (3, None, None),
        (None, 0, 1),
        (777, 0, 1),
        (100, 1, 0),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(100)]
    corpus_df = documents(spark, rows)
    classifier = fit_quality_classifier(
        corpus_df,
        with_conflicting_columns(spark.createDataFrame(labels, SCHEMAS["labels"])),
    )

    predictions = classify_documents(
        corpus_df, classifier, *map(F.col, NO_SITE_COLUMNS)
    ).collect()
    assert len(predictions) == len(rows) and all(
        math.isfinite(value) for row in predictions for value in row[2:]
    )
    kept_by_id = {row.doc_id: row.kept for row in predictions}
    assert [kept_by_id[doc_id] for doc_id in range(0, 60, 5)] == [True] * 6 + [
        False
    ] * 6
    assert [kept_by_id[doc_id] for doc_id in (100, 101, 102, 110, 111)] == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_drops_only_blank_documents_when_labels_are_empty(spark):
    rows = make_edge_case_documents(0)
    classifier = fit_quality_classifier(
        documents(spark, rows), spark.createDataFrame([], SCHEMAS["labels"])
    )
    filtered_df = drop_rejected(
        documents(spark, rows), classifier, *map(F.col, NO_SITE_COLUMNS)
    )
    assert_same_rows(
        filtered_df, documents(spark, [row for row in rows if (row[1] or "").strip()])
    )


def test_empty_input_returns_no_predictions(spark):
    assert (
        classify_documents(
            documents(spark, []), HANDCRAFTED_CLASSIFIER, *map(F.col, NO_SITE_COLUMNS)
        ).collect()
        == []
    )


def test_parses_host_and_path_from_url(spark):
    urls = [
        ("https://WWW.Example.com/en/a/1?x=/y/",),
        ("http://m.example.org/page",),
        ("not a url",),
        (None,),
    ]
    sites_df = (
        spark.createDataFrame(urls, "url string")
        .select(*parse_host_and_path(F.col("url")))
        .toDF("host", "path")
    )
    assert_same_rows(
        sites_df,
        [("example.com", "en"), ("m.example.org", ""), (None, None), (None, None)],
    )
