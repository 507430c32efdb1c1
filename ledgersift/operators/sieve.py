"""Bloom filters that avoid shuffling most of a large table in a selective join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.joins import null_safe_join

# Keys hash into this many buckets, so a per-bucket aggregate can be broadcast regardless of key cardinality.
SLOTS = 1 << 20


def slot(keys: Sequence[str]) -> Column:
    """Return the hash bucket of a row's `keys`. Equal keys of the same types share a bucket, including nulls."""
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose `keys` may be in `lookup_df` and definite non-matches.

    This uses a Bloom filter with one word per bucket. The false positive rate grows with the number of
    lookup keys, so an exact check must follow. Rows with equal keys end up in the same output. Both
    inputs need the same key types.
    """
    bloom_df, might_match = _build_bloom_filter(lookup_df, keys)
    return rows.join(bloom_df, might_match, "left_semi"), rows.join(
        bloom_df, might_match, "left_anti"
    )


def bloom_filter_unless(
    is_exempt: Column, rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows that satisfy `is_exempt` or pass the Bloom filter for `lookup_df`, in a single scan."""
    bloom_df, might_match = _build_bloom_filter(lookup_df, keys)
    return (
        rows.join(bloom_df, might_match, "left")
        .where(is_exempt | F.isnotnull("_slot"))
        .drop(*bloom_df.columns)
    )


def bloom_semi_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the exact null-safe semi join with `lookup_df`. Only rows that pass the Bloom filter are shuffled."""
    candidates_df, _ = split_by_bloom_filter(rows, lookup_df, keys)
    return null_safe_join(
        candidates_df, lookup_df.select(*keys).distinct(), keys, "left_semi"
    )


def bloom_anti_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that `bloom_semi_join` excludes. Scans `rows` twice, but shuffles only possible matches."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, lookup_df, keys)
    return unmatched_df.unionByName(
        null_safe_join(candidates_df, lookup_df.select(*keys), keys, "left_anti")
    )


def _build_bloom_filter(
    lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter (at most one word per bucket) and the join condition that probes it."""
    mask = F.lit(0).cast("long")
    for shift in (40, 46, 52, 58):
        bit_index = F.shiftright(F.xxhash64(*keys), shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    bloom_df = F.broadcast(
        lookup_df.groupBy(slot(keys).alias("_slot")).agg(F.bit_or(mask).alias("_word"))
    )
    return bloom_df, (slot(keys) == F.col("_slot")) & (
        F.bitwise_not("_word").bitwiseAND(mask) == 0
    )
