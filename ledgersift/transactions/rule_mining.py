"""Mining of candidate rules: minimal attribute patterns whose transactions are mostly labelled as fraud."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.transactions.cleaning import with_parsed_times
from ledgersift.transactions.evaluation import labelled
from ledgersift.workspace import materialize

PATTERN_ATTRIBUTES = (
    "merchant",
    "transaction_type",
    "txn_location",
    "day_part",
    "amount_digits",
)


def mine_minimal_fraud_patterns(
    transactions: DataFrame,
    reviews: DataFrame,
    min_frauds: int = 5,
    min_precision: float = 0.5,
) -> DataFrame:
    """Find patterns with at least `min_frauds` frauds, precision above `min_precision` and no qualifying subpattern.

    A pattern fixes the values of a subset of `PATTERN_ATTRIBUTES`; the rest are null and act as wildcards.
    `day_part` is the six-hour bucket of the day, and `amount_digits` counts the digits before the decimal point.
    """
    derived_attributes = {
        "day_part": F.floor(F.hour("txn_time") / 6).cast("int"),
        "amount_digits": _count_integer_digits(F.abs("amount")),
    }
    labelled_transactions = with_parsed_times(
        labelled(transactions, reviews)
    ).withColumns(derived_attributes)
    attribute_counts = labelled_transactions.groupBy(*PATTERN_ATTRIBUTES).agg(
        F.count("*").alias("txn_count"), F.count_if("is_fraud").alias("frauds")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("txn_count", "frauds"))
    patterns = (
        attribute_counts.withColumn("pattern", F.explode(_candidate_patterns()))
        .groupBy("pattern")
        .agg(*sum_exprs)
    )
    with_precision = patterns.withColumn(
        "precision_rate", F.col("frauds") / F.col("txn_count")
    )
    qualified = materialize(
        with_precision.where(
            (F.col("frauds") >= min_frauds) & (F.col("precision_rate") > min_precision)
        )
    )

    subpatterns = qualified.select("pattern", "pattern.*").select(
        "pattern", F.explode(_candidate_patterns()).alias("part")
    )
    qualified_keys = qualified.select(F.col("pattern").alias("part"))
    redundant = subpatterns.where(F.col("part") != F.col("pattern")).join(
        qualified_keys, "part", "left_semi"
    )
    minimal = qualified.join(redundant, "pattern", "left_anti")
    return minimal.select("pattern.*", "txn_count", "frauds", "precision_rate")


def _candidate_patterns() -> Column:
    """Return an array with one pattern for each non-empty subset of the row's non-null attributes."""

    def build_pattern(subset: tuple[str, ...]) -> Column:
        pattern = F.struct(
            *(
                F.when(F.lit(name in subset), F.col(name)).alias(name)
                for name in PATTERN_ATTRIBUTES
            )
        )
        return F.when(
            F.expr(" AND ".join(f"{name} IS NOT NULL" for name in subset)), pattern
        )

    subsets = (
        subset
        for size in range(len(PATTERN_ATTRIBUTES))
        for subset in combinations(PATTERN_ATTRIBUTES, size + 1)
    )
    return F.array_compact(F.array(*map(build_pattern, subsets)))


def _count_integer_digits(magnitude: Column) -> Column:
    """Count integer digits from the string representation, since log10 can round up just below a power of ten."""
    text = magnitude.cast("string")
    digits_from_exponent = F.substring_index(text, "E", -1).try_cast("int") + 1
    return F.when(magnitude >= 1e7, digits_from_exponent).otherwise(
        F.instr(text, ".") - 1
    )
