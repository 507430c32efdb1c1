"""Detects PII with regex rules, then bootstraps from the surrounding words to find more.

Rule matches are the seeds. The bigrams before and after a mention are each a context pattern. Patterns
and their adjacent values form a bipartite graph, over which confidence is propagated iteratively
(Agichtein and Gravano, 2000). Trusted patterns then detect identifiers that no rule matches.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.llm.corpus import texts
from ledgersift.operators.columns import with_columns_no_pushdown
from ledgersift.operators.joins import join_groups
from ledgersift.workspace import materialize, release

DISCOVERED = "identifier"

# Maximum number of bigrams (8 bytes each) to broadcast for counting. Larger sets are counted with a shuffle.
BROADCAST_PAIRS = 2_000_000

_FIRST_PART_IN = 32
_CONTEXT_CHARACTERS = 64
# Maps each digit to the digit sum of its double.
_LUHN_DOUBLING = "0123456789", "0246813579"


class PiiRule(NamedTuple):
    """A detection rule. Texts matching `hint` are searched for `pattern`, and matches failing `is_valid` are dropped."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_valid_card_number(value: Column) -> Column:
    reversed_digits = F.split(F.reverse(_extract_digits(value)), "")
    terms = F.transform(
        reversed_digits,
        lambda digit, index: F.when(index % 2 == 0, digit).otherwise(
            F.translate(digit, *_LUHN_DOUBLING)
        ),
    )
    checksum = F.aggregate(
        terms, F.lit(0), lambda total, term: total + term.cast("int")
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


# Possessive quantifiers and lookbehinds do not change the matches. They keep matching linear and avoid stack overflows.
RULES = {
    "email": PiiRule(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": PiiRule(
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    "card": PiiRule("[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    "phone": PiiRule(
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}
# Candidate identifiers: a token containing a digit, an at sign or an underscore, or space-separated digit groups.
_CANDIDATE = PiiRule(
    "[0-9@_]",
    r"(?<![\w@.%+-])[A-Za-z.%+-]*+[0-9@_](?:[.%+/-]*+[\w@]|(?<=[0-9])\)?\x20\(?[0-9])*+",
    lambda value: F.length(value) >= 6,
)
_ALL_RULES = {**RULES, DISCOVERED: _CANDIDATE}


@dataclass(frozen=True)
class PiiDetector:
    """Finds the leftmost non-overlapping valid matches of each rule in `RULES`, plus identifiers in similar contexts.

    A pattern's confidence is the mean confidence of its distinct values, times the fraction of its bigram's
    corpus occurrences that are adjacent to a candidate identifier. A pattern is trusted if it reaches
    `min_confidence` and at least `min_support` of its values are known. Seeds have confidence 1. Any other
    value's confidence is the probability that at least one of its trusted patterns is correct (noisy-OR).
    Such a value is flagged wherever it occurs outside a rule match, and supports further patterns in the
    next iteration, for at most `iterations` iterations.

    Null or empty texts have no spans. Ids may be null or duplicated. Duplicate rows get the same result and
    add no support, which counts distinct values. Texts are never truncated. Other columns are ignored.
    Empty input produces empty output.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.5

    def find(self, documents: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
        """Return `doc_id` and `spans` (`kind`, `start`, exclusive `end`, `confidence`) for each row.

        Offsets are in code points. Spans are sorted by start, then by the order of their kinds in `RULES`.
        Learned spans have the kind `DISCOVERED`. `seeds` may supply more known identifiers in a `value` column.
        """
        corpus = texts(documents)
        mentions = materialize(_extract_mentions(corpus))
        is_rule_match = F.col("kind") != DISCOVERED
        seed_values = mentions.where(is_rule_match).select("value")
        if seeds is not None:
            seed_values = seed_values.union(seeds.select(_hash_value(F.col("value"))))
        scores = self._bootstrap(
            mentions,
            seed_values.distinct().withColumn("confidence", F.lit(1.0)),
            corpus,
        )

        candidates = mentions.where(~is_rule_match)
        scored_values = candidates.groupBy("value").count().join(scores, "value")
        learned_spans = join_groups(
            candidates,
            scored_values,
            ["value"],
            "count",
            where=F.isnotnull("confidence"),
        ).drop("count")
        spans = (
            mentions.where(is_rule_match)
            .withColumn("confidence", F.lit(1.0))
            .unionByName(learned_spans)
        )
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("start", "rank", "kind", "end", "confidence"))
        )
        output_spans = F.transform(
            sorted_spans,
            lambda span: F.struct(
                *(
                    span[name].alias(name)
                    for name in ("kind", "start", "end", "confidence")
                )
            ),
        )
        doc_spans = corpus.select("doc").join(
            spans.groupBy("doc").agg(output_spans.alias("spans")), "doc", "left"
        )
        return doc_spans.select(
            "doc.doc_id", F.coalesce("spans", F.array()).alias("spans")
        )

    def _bootstrap(
        self, mentions: DataFrame, seeds: DataFrame, corpus: DataFrame
    ) -> DataFrame:
        """Compute the `confidence` of each `value` that is a seed or has a trusted pattern."""
        edges = self._graph(mentions, corpus)
        degrees = edges.groupBy("value").agg(F.count("*").alias("patterns"))
        scores, total_trust = seeds, 0.0
        for _ in range(self.iterations):
            scored_edges = join_groups(
                edges, degrees.join(scores, "value", "left"), ["value"], "patterns"
            )
            patterns = scored_edges.groupBy("side", "pair").agg(
                F.count("*").alias("values"),
                F.count("confidence").alias("support"),
                (F.max("specificity") * F.sum("confidence") / F.count("*")).alias(
                    "trust"
                ),
            )
            is_trusted = (F.col("support") >= self.min_support) & (
                F.round("trust", 9) >= self.min_confidence
            )
            trusted_patterns = materialize(patterns.where(is_trusted))
            previous_trust = total_trust
            total_trust = trusted_patterns.agg(F.sum("trust")).first()[0] or 0.0
            if math.isclose(total_trust, previous_trust):
                break
            trusted_edges = join_groups(
                edges,
                trusted_patterns,
                ["side", "pair"],
                "values",
                where=F.isnotnull("trust"),
            )
            evidence = seeds.union(trusted_edges.select("value", "trust")).groupBy(
                "value"
            )
            scores = materialize(
                evidence.agg(
                    (1 - F.product(1 - F.col("confidence"))).alias("confidence")
                )
            )
        return scores

    def _graph(self, mentions: DataFrame, corpus: DataFrame) -> DataFrame:
        """Build one edge per `value` and pattern (`side`, `pair`) that could become trusted, with its `specificity`."""
        contexts = mentions.select(
            "value",
            "rows",
            F.posexplode(F.array("before", "after")).alias("side", "pair"),
        )
        edges = (
            contexts.where(F.isnotnull("pair"))
            .groupBy("side", "pair", "value")
            .agg(F.sum("rows").alias("count"))
        )
        edges = materialize(edges)
        patterns = edges.groupBy("side", "pair").agg(
            F.count("*").alias("degree"), F.sum("count").alias("uses")
        )
        specific_patterns = self._specific(
            patterns.where(F.col("degree") >= self.min_support), corpus
        )
        graph = join_groups(
            edges.drop("count"),
            specific_patterns,
            ["side", "pair"],
            "degree",
            where=F.isnotnull("degree"),
        )
        graph = materialize(graph.drop("degree"))
        release(edges)
        return graph

    def _specific(self, patterns: DataFrame, corpus: DataFrame) -> DataFrame:
        """Return the patterns whose corpus-wide `specificity` is at least `min_confidence`.

        Counts only increase, so a bigram that is already too frequent in a small sample can be safely pruned.
        This avoids counting common bigrams, which make up nearly all occurrences, in the rest of the corpus.
        """
        in_sample = F.pmod("doc.text_hash", _FIRST_PART_IN) == 0
        uses = F.col("uses")
        occurrences = F.col("occurrences")
        candidates = materialize(patterns.withColumn("occurrences", F.lit(0)))
        for subset in (corpus.where(in_sample), corpus.where(~in_sample)):
            counts = candidates.join(_count_bigrams(subset, candidates), "pair", "left")
            counts = counts.withColumn(
                "occurrences", occurrences + F.coalesce("count", F.lit(0))
            ).drop("count")
            previous = candidates
            candidates = materialize(
                counts.where(uses >= self.min_confidence * occurrences)
            )
            release(previous)
        return candidates.select(
            "side",
            "pair",
            "degree",
            (uses / F.greatest(uses, occurrences)).alias("specificity"),
        )


def _extract_mentions(corpus: DataFrame) -> DataFrame:
    """Extract valid rule matches and the candidates that do not overlap them, with hashed values and contexts.

    Each text is split into gaps and matches, so a match's offset is the running sum of their lengths.
    """
    text, searches = F.col("text"), []
    for rank, (kind, rule) in enumerate(_ALL_RULES.items()):
        search_result = F.struct(
            F.lit(rank).alias("rank"),
            F.lit(kind).alias("kind"),
            F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("match"),
            F.split(text, rule.pattern).alias("gap"),
        )
        searches.append(F.when(text.rlike(rule.hint), search_result))
    split_texts = corpus.where(text.rlike(_CANDIDATE.hint)).select(
        "doc", F.inline(F.array_compact(F.array(*searches)))
    )
    split_texts = split_texts.withColumn("next_gap", F.slice("gap", 2, F.size("gap")))
    parts = split_texts.select(
        "doc",
        "rank",
        "kind",
        F.posexplode(F.arrays_zip("match", "gap", "next_gap")).alias("n", "part"),
    )
    parts = parts.select("doc", "rank", "kind", "n", "part.*").where(
        F.isnotnull("match")
    )

    match = F.col("match")
    is_valid = F.coalesce(
        *(
            F.when(F.col("kind") == kind, rule.is_valid(match))
            for kind, rule in _ALL_RULES.items()
        )
    )
    matches = parts.select(
        "doc",
        "rank",
        "kind",
        "n",
        F.length("gap").alias("skipped"),
        F.length(match).alias("length"),
        is_valid.alias("is_valid"),
        _hash_value(match).alias("value"),
        _hash_bigram_at(F.right("gap", F.lit(_CONTEXT_CHARACTERS)), -2).alias("before"),
        _hash_bigram_at(F.left("next_gap", F.lit(_CONTEXT_CHARACTERS)), 1).alias(
            "after"
        ),
    )
    matches = (
        matches.groupBy(*matches.columns)
        .agg(F.count("*").alias("rows"))
        .repartition("doc")
    )
    end = (
        F.sum(F.col("skipped") + F.col("length"))
        .over(Window.partitionBy("doc", "kind").orderBy("n"))
        .cast("int")
    )
    spans = (
        matches.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .where("is_valid")
    )

    is_rule_match = F.col("kind") != DISCOVERED
    doc_window = Window.partitionBy("doc")
    max_previous_end = F.max(F.when(is_rule_match, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(is_rule_match, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (max_previous_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    mentions = spans.withColumn("is_kept", is_rule_match | ~overlaps).where("is_kept")
    return mentions.select(
        "doc",
        "doc.doc_id",
        "rank",
        "kind",
        "start",
        "end",
        "value",
        "before",
        "after",
        "rows",
    )


def _count_bigrams(corpus: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count bigram occurrences in `corpus`, covering at least those in the materialized `patterns` table."""
    tokenized = with_columns_no_pushdown(
        corpus.select("text"), {"words": _words(F.col("text"))}
    ).where(F.size("words") > 1)
    shifted = (
        F.slice("words", start, F.size("words") - 1).alias(f"word_{start}")
        for start in (1, 2)
    )
    bigrams = tokenized.select(F.inline(F.arrays_zip(*shifted))).select(
        F.xxhash64("word_1", "word_2").alias("pair")
    )
    if patterns.count() <= BROADCAST_PAIRS:
        bigrams = bigrams.join(
            F.broadcast(patterns.select("pair")), "pair", "left_semi"
        )
    return bigrams.groupBy("pair").count()


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _hash_bigram_at(context: Column, start: int) -> Column:
    """Hash the bigram at `start` (using `slice` indexing), or return null if there are fewer than two words."""
    bigram = F.slice(_words(context), start, 2)
    return F.when(F.size(bigram) == 2, F.xxhash64(bigram))


def _hash_value(value: Column) -> Column:
    return F.xxhash64(F.lower(value))
