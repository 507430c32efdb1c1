"""Classifies document quality from text and site statistics using hierarchical empirical Bayes.

A classifier predicts the probability of each defect for every document. These are summed per path and per
host. Host rates are shrunk towards the corpus rate, and path rates towards their host's rate, with prior
strengths estimated from the between-site variance. The path rate then replaces the corpus rate as the
document's prior. As a result, the site decides borderline cases, and sites with few documents have little effect.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgersift.llm.blocks import Columns, map_blocks
from ledgersift.llm.classifier import MAX_LABELLED_ROWS, Classifier
from ledgersift.llm.corpus import DOC_FIELD_DDL, texts, without
from ledgersift.operators.joins import join_groups
from ledgersift.workspace import materialize

# Lower and upper bounds on prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e12
_MIN_RATE = 1e-6
_CLASSIFIER_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Prior:
    """A defect's corpus rate, and the pseudo-counts that weight the parent rate at the host and path levels."""

    rate: float
    host_strength: float
    path_strength: float


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED_ROWS
) -> Classifier:
    """Fit a classifier for `junk` and `toxic` on at most `max_labelled` rows of `doc_id, quality, toxic` (0 or 1)."""
    defects = {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    return Classifier.fit(documents, labels, defects, max_labelled)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host, lowercased and without `www.`, and the first directory of its path."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def classify_documents(
    documents: DataFrame,
    classifier: Classifier,
    host: Column,
    path: Column,
    max_risk: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, `kept`, and three probabilities for each defect that `classifier` predicts.

    `<defect>_text` uses the text alone, `<defect>_site` uses the other documents of the same path and host,
    and `<defect>_risk` combines both. A row is kept if it contains a word and no risk exceeds `max_risk`.

    Null, empty and blank texts are therefore rejected, and a risk equal to `max_risk` passes. A null host or
    path is treated as a regular site. Rows with null ids and duplicate rows are counted and classified
    normally. Texts are never truncated. Other columns are ignored. Empty input produces empty output.
    """
    classified = _classify(documents, classifier, host, path, max_risk)
    return classified.select("doc.doc_id", *classified.columns[1:])


def drop_rejected(
    documents: DataFrame,
    classifier: Classifier,
    host: Column,
    path: Column,
    max_risk: float = 0.5,
) -> DataFrame:
    """Return the rows `classify_documents` keeps, unchanged. Rows sharing an id and text are kept or dropped together."""
    return without(
        documents,
        _classify(documents, classifier, host, path, max_risk).where(~F.col("kept")),
    )


def _classify(
    documents: DataFrame,
    classifier: Classifier,
    host: Column,
    path: Column,
    max_risk: float,
) -> DataFrame:
    defects = list(classifier.weights)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return *batch.drop_columns("text").columns, *classifier.log_odds(batch["text"])

    site_columns = host.cast("string").alias("host"), path.cast("string").alias("path")
    corpus = texts(
        documents,
        *site_columns,
        F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)).alias("has_words"),
    )
    schema = (
        f"{DOC_FIELD_DDL}, host string, path string, has_words boolean, "
        + ", ".join(f"{name} double" for name in defects)
    )
    predictions = map_blocks(corpus, score_batch, schema, _CLASSIFIER_BLOCK_BYTES)
    text_scores = materialize(
        predictions.withColumn("row", F.monotonically_increasing_id())
    )

    site_stats = materialize(
        _aggregate_by_site(text_scores.where("has_words"), defects)
    )
    moments = site_stats.agg(
        *(_anova_sums(defect).alias(defect) for defect in defects)
    ).first()
    columns = {}
    for defect in defects:
        columns |= _posterior(defect, _estimate_prior(moments[defect]))
    is_kept = reduce(
        and_,
        [columns[f"{defect}_risk"] <= max_risk for defect in defects],
        F.col("has_words"),
    )
    joined = join_groups(text_scores, site_stats, ["host", "path"], "path_rows")
    return joined.select(
        "doc",
        is_kept.alias("kept"),
        *(value.alias(name) for name, value in columns.items()),
    )


def _aggregate_by_site(text_scores: DataFrame, defects: list[str]) -> DataFrame:
    """Aggregate document counts and expected defect counts per path, along with the totals for its host."""
    path_stats = text_scores.groupBy("host", "path").agg(
        F.count("*").alias("path_rows"),
        *(F.sum(_sigmoid(F.col(defect))).alias(f"path_{defect}") for defect in defects),
        *(
            F.sum(_sigmoid(F.col(defect)) ** 2).alias(f"squares_{defect}")
            for defect in defects
        ),
    )
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("host_paths"),
        *(F.sum(f"path_{name}").alias(f"host_{name}") for name in ["rows", *defects]),
    )
    return join_groups(path_stats, host_stats, ["host"], "host_paths")


def _anova_sums(defect: str) -> Column:
    """Return the sums over all paths needed for a nested analysis of variance (ANOVA)."""
    path_rows = F.col("path_rows").cast("double")
    host_rows = F.col("host_rows")
    total = F.col(f"path_{defect}")
    sums = {
        "rows": path_rows,
        "paths": F.lit(1),
        "hosts": 1 / F.col("host_paths"),
        "total": total,
        "by_row": F.col(f"squares_{defect}"),
        "by_path": total * total / path_rows,
        "by_host": total * F.col(f"host_{defect}") / host_rows,
        "path_sizes": path_rows * path_rows,
        "path_sizes_in_host": path_rows * path_rows / host_rows,
        "host_sizes": path_rows * host_rows,
    }
    return F.struct(
        *(
            F.coalesce(F.sum(value), F.lit(0)).alias(name)
            for name, value in sums.items()
        )
    )


def _estimate_prior(sums: Row) -> Prior:
    """Estimate the prior from host, path and residual variance components, using the method of moments."""
    num_rows = max(sums.rows, 1)
    rate = min(max(sums.total / num_rows, _MIN_RATE), 1 - _MIN_RATE)
    residual_variance = (
        (sums.by_row - sums.by_path) / (num_rows - sums.paths)
        if num_rows > sums.paths
        else rate * (1 - rate)
    )

    excess = sums.by_path - sums.by_host - (sums.paths - sums.hosts) * residual_variance
    path_variance = max(excess, 0) / max(num_rows - sums.path_sizes_in_host, 1)
    excess = (
        sums.by_host - sums.total**2 / num_rows - (sums.hosts - 1) * residual_variance
    )
    excess -= path_variance * (sums.path_sizes_in_host - sums.path_sizes / num_rows)
    host_variance = max(excess, 0) / max(num_rows - sums.host_sizes / num_rows, 1)

    def estimate_strength(variance: float) -> float:
        concentration = (
            rate * (1 - rate) / variance - 1 if variance else STRONGEST_PRIOR
        )
        return min(max(concentration, WEAKEST_PRIOR), STRONGEST_PRIOR)

    return Prior(
        rate, estimate_strength(host_variance), estimate_strength(path_variance)
    )


def _posterior(defect: str, prior: Prior) -> dict[str, Column]:
    text_prob = _sigmoid(F.col(defect))

    def shrink_rate(level: str, parent_rate: Column, strength: float) -> Column:
        """Shrink the leave-one-out rate towards `parent_rate`. Excluding the document avoids counting its text twice."""
        return (F.col(f"{level}_{defect}") - text_prob + strength * parent_rate) / (
            F.col(f"{level}_rows") - 1 + strength
        )

    site_rate = shrink_rate(
        "path",
        shrink_rate("host", F.lit(prior.rate), prior.host_strength),
        prior.path_strength,
    )
    site_rate = F.least(F.greatest(site_rate, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))
    site_rate = F.when(F.col("has_words"), site_rate).otherwise(prior.rate)
    risk = _sigmoid(F.col(defect) + _logit(site_rate) - _logit(F.lit(prior.rate)))
    return {
        f"{defect}_text": text_prob,
        f"{defect}_site": site_rate,
        f"{defect}_risk": risk,
    }


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
