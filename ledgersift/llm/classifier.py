"""Logistic regression text classifiers using style features and discriminative terms."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.arrays import lengths_to_offsets, find_runs
from ledgersift.llm.blocks import Columns, map_blocks
from ledgersift.llm.corpus import texts
from ledgersift.llm.words import TokenizedTexts, lookup_indices
from ledgersift.workspace import materialize, release

MAX_LABELLED_ROWS = 20_000

# A term is a lowercase word stripped of punctuation, or one of its stems. It qualifies if it occurs in at least
# `MIN_EXAMPLES` positive examples, which hold at least half of its total density. The most frequent ones are kept.
STEM_LENGTHS = (3, 5, 7)
MAX_TERM_LENGTH = 40
MIN_EXAMPLES = 3
MAX_TERMS = 4_096

# Term counts are normalized per `PAGE_WORDS` words, smoothed by adding `PADDING_WORDS` to each text's length.
PAGE_WORDS, PADDING_WORDS = 400, 100

# An intercept, the text length, and nine word-level ratios with their squares.
NUM_STYLE_FEATURES = 20

_STEPS = 400
_STEP_SIZE = 1.5
_STYLE_PENALTY = 1.0
_TERM_PENALTY = 0.3


class _TermFeatures(NamedTuple):
    """Sparse term matrix, sorted by text: text `owners[i]` has density `densities[i]` for term index `terms[i]`."""

    owners: np.ndarray
    terms: np.ndarray
    densities: np.ndarray


@dataclass(frozen=True)
class Classifier:
    """One logistic regression model per fault, sharing the vocabulary `terms`. Build one with `Classifier.fit`."""

    terms: pa.Array
    weights: Mapping[str, tuple[np.ndarray, np.ndarray] | None]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        faults: Mapping[str, Column],
        max_labelled: int = MAX_LABELLED_ROWS,
    ) -> Classifier:
        """Train on at most `max_labelled` labelled texts, sampled by a hash of their ids.

        `faults` maps names to conditions on the columns of `labels`. A null condition counts as unlabelled for
        that fault, and conflicting labels for the same id or identical texts are averaged. Labels without an id
        or a text are ignored. A fault gets a model only if it has both positive and negative examples.
        """
        labelled = materialize(
            _build_training_examples(documents, labels, faults, max_labelled)
        )
        # An id may have many texts, so apply the limit to the texts as well.
        sampled_hashes = (
            labelled.select("text_hash").orderBy("text_hash").limit(max_labelled)
        )
        examples = labelled.join(F.broadcast(sampled_hashes), "text_hash")
        terms = _select_top_terms(examples, list(faults))

        def featurize(block: pa.RecordBatch) -> Columns:
            style, (text_indices, *term_arrays) = _extract_features(
                block["text"], terms
            )
            offsets = lengths_to_offsets(
                np.bincount(text_indices, minlength=len(block))
            )
            list_columns = (
                pa.LargeListArray.from_arrays(offsets, values) for values in term_arrays
            )
            return block["text_hash"], block["targets"], list(style), *list_columns

        schema = "text_hash bigint, targets array<double>, style array<double>"
        schema += ", terms array<smallint>, densities array<float>"
        features = (
            map_blocks(examples, featurize, schema).toArrow().sort_by("text_hash")
        )
        release(labelled)
        return cls(
            terms,
            {
                fault: _fit_fault_model(features, i, len(terms))
                for i, fault in enumerate(faults)
            },
        )

    def log_odds(self, block: pa.Array) -> list[np.ndarray]:
        """Return the log odds of each fault for each non-null text, or negative infinity if the fault has no model."""
        features = _extract_features(block, self.terms)
        return [
            _log_odds(*features, *weights) if weights else np.full(len(block), -np.inf)
            for weights in self.weights.values()
        ]


def term_density(
    term_count: np.ndarray | int, word_count: np.ndarray | int
) -> np.ndarray:
    """Return the log-scaled term frequency, normalized by text length.

    Long texts contain many rare words by chance, so presence alone is a weak signal.
    """
    return np.log1p(term_count * PAGE_WORDS / (word_count + PADDING_WORDS))


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, faults: Mapping[str, Column], limit: int
) -> DataFrame:
    label_means = [F.avg(condition.cast("double")) for condition in faults.values()]
    sampled = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.array(*label_means).alias("targets"))
    )
    sampled = sampled.orderBy(F.xxhash64("doc_id")).limit(limit)
    labelled = (
        texts(documents).select("doc.*", "text").join(F.broadcast(sampled), "doc_id")
    )
    targets = F.array(*(F.avg(F.col("targets")[i]) for i in range(len(faults))))
    by_text = labelled.where(F.col("text").rlike(r"\S")).groupBy("text_hash")
    return by_text.agg(F.any_value("text").alias("text"), targets.alias("targets"))


def _select_top_terms(examples: DataFrame, faults: Sequence[str]) -> pa.Array:
    def compute_term_stats(block: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(block["text"])
        forms = _expand_with_stems(_normalize_words(words.vocabulary))
        terms = pc.unique(pa.concat_arrays(forms)).drop_null()
        features = _extract_term_features(words, forms, terms)
        targets = (
            np.asarray(block["targets"].flatten())
            .reshape(len(block), -1)[features.owners]
            .T
        )
        weights = [
            weight
            for target in targets
            for weight in (target, (2 * target - 1) * features.densities)
        ]
        return terms, *(
            np.bincount(features.terms, np.nan_to_num(weight), len(terms))
            for weight in weights
        )

    stat_cols = [(f"texts_{i}", f"surplus_{i}") for i in range(len(faults))]
    stats = map_blocks(
        examples,
        compute_term_stats,
        ", ".join(["term string", *(f"{a} double, {b} double" for a, b in stat_cols)]),
    )
    positive_counts = [
        F.when(F.round(F.sum(surplus), 9) >= 0, F.sum(positives))
        for positives, surplus in stat_cols
    ]
    terms = stats.groupBy("term").agg(
        F.array_max(F.array(*positive_counts)).alias("examples")
    )
    top_terms = (
        terms.where(F.col("examples") >= MIN_EXAMPLES)
        .orderBy(F.desc("examples"), "term")
        .limit(MAX_TERMS)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    return pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation)


def _expand_with_stems(normalized: pa.Array) -> list[pa.Array]:
    """Return each word and its stems (a prefix plus a trailing space). A stem is null if the word is too short."""
    words = pc.utf8_slice_codeunits(normalized, 0, MAX_TERM_LENGTH)
    lengths = pc.utf8_length(words)
    return [words] + [
        pc.if_else(
            pc.greater_equal(lengths, stem_len),
            pc.utf8_replace_slice(words, stem_len, MAX_TERM_LENGTH, " "),
            None,
        )
        for stem_len in STEM_LENGTHS
    ]


def _extract_term_features(
    words: TokenizedTexts, forms: Sequence[pa.Array], terms: pa.Array
) -> _TermFeatures:
    packed_pairs = []
    for form in forms:
        term_indices = lookup_indices(terms, form)[words.codes]
        packed_pairs.append(
            words.owners[term_indices >= 0] << 32 | term_indices[term_indices >= 0]
        )
    sorted_pairs = np.sort(np.concatenate(packed_pairs))
    run_starts, counts = find_runs(sorted_pairs)
    text_indices, term_indices = np.divmod(sorted_pairs[run_starts], 1 << 32)
    return _TermFeatures(
        text_indices, term_indices, term_density(counts, words.counts[text_indices])
    )


def _extract_features(
    block: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, _TermFeatures]:
    """Return one row of style features per text (intercept first) and the sparse features for `terms`."""
    words = TokenizedTexts.of(block)
    normalized = _normalize_words(words.vocabulary)
    trimmed_lengths = pc.utf8_length(normalized).to_numpy()
    raw_lengths = pc.utf8_length(words.vocabulary).to_numpy()

    sorted_pairs = np.sort(words.owners << 32 | words.codes)
    run_starts, frequencies = find_runs(sorted_pairs)
    max_repeats = np.zeros(len(block))
    np.maximum.at(max_repeats, sorted_pairs[run_starts] >> 32, frequencies - 1.0)
    consecutive_starts, consecutive_counts = find_runs(words.owners, words.codes)
    counts = [
        words.sums(pc.utf8_is_upper(words.vocabulary)),
        words.sums(pc.invert(pc.utf8_is_alpha(normalized))),
        words.sums(raw_lengths - trimmed_lengths == 1),
        words.sums(raw_lengths - trimmed_lengths > 1),
        words.sums((trimmed_lengths > 0) & (trimmed_lengths <= 3)),
        words.sums(trimmed_lengths > 20),
        np.bincount(sorted_pairs[run_starts] >> 32, frequencies - 1, len(block)),
        np.bincount(
            words.owners[consecutive_starts], consecutive_counts - 1, len(block)
        ),
        max_repeats,
    ]
    # Smooth the denominator to avoid extreme ratios for very short texts.
    ratios = np.column_stack(counts) / (words.counts[:, None] + 3)
    style = np.column_stack(
        [np.ones(len(block)), np.log1p(words.counts) / 10, ratios, ratios**2]
    )
    return style, _extract_term_features(words, _expand_with_stems(normalized), terms)


def _log_odds(
    style: np.ndarray,
    term_features: _TermFeatures,
    style_weights: np.ndarray,
    term_weights: np.ndarray,
) -> np.ndarray:
    return style @ style_weights + np.bincount(
        term_features.owners,
        term_weights[term_features.terms] * term_features.densities,
        len(style),
    )


def _fit_fault_model(
    examples: pa.Table, fault_idx: int, num_terms: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Minimize the regularized log loss with AdaGrad. Term weights are non-negative and L1-penalized for sparsity."""
    examples = examples.filter(
        pc.is_valid(pc.list_element(examples["targets"], fault_idx))
    )
    targets = pc.list_element(examples["targets"], fault_idx).to_numpy()
    if not 0 < targets.sum() < len(targets):
        return None
    text_indices = pc.list_parent_indices(examples["terms"].combine_chunks()).to_numpy()
    term_features = _TermFeatures(
        text_indices,
        *(
            pc.list_flatten(examples[name]).to_numpy()
            for name in ("terms", "densities")
        ),
    )
    raw_style = pc.list_flatten(examples["style"]).to_numpy().reshape(len(examples), -1)
    mean = raw_style.mean(axis=0)
    scale = raw_style.std(axis=0) + 0.1
    mean[0] = 0
    style = (raw_style - mean) / scale
    style_dim = raw_style.shape[1]

    weights = np.zeros(style_dim + num_terms)
    squared_grad_sum = np.ones(style_dim + num_terms)
    for _ in range(_STEPS):
        errors = (
            1
            + np.tanh(
                _log_odds(
                    style, term_features, weights[:style_dim], weights[style_dim:]
                )
                / 2
            )
        ) / 2 - targets
        style_grad = style.T @ errors + _STYLE_PENALTY * weights[:style_dim]
        term_grad = (
            np.bincount(
                term_features.terms,
                errors[text_indices] * term_features.densities,
                num_terms,
            )
            + _TERM_PENALTY
        )
        grad = np.concatenate([style_grad, term_grad])
        squared_grad_sum += grad**2
        weights -= _STEP_SIZE * grad / np.sqrt(squared_grad_sum)
        weights[style_dim:] = np.maximum(weights[style_dim:], 0)

    style_weights = weights[:style_dim] / scale
    style_weights[0] -= mean @ style_weights
    return style_weights, weights[style_dim:]
