"""Change point detection on each account's spending level, using binary segmentation."""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.operators.group_sizes import SMALL_GROUP, split_by_group_size
from ledgersift.operators.joins import join_groups
from ledgersift.operators.series import Series
from ledgersift.transactions.detector import ACCOUNT_KEY, MIN_FLAGGABLE_GROUP_SIZE
from ledgersift.transactions.patterns import TIME_ORDER
from ledgersift.workspace import materialize, release

# Gains of at least this fraction of the best gain count as ties, so floating-point error cannot decide the split.
_TIE_TOLERANCE_FACTOR = 1 - 1e-12
_SEGMENT_KEY = ("account_id", "start")


@dataclass(frozen=True)
class SplitCriteria:
    """Thresholds for accepting a segment's best split. Cost is the sum of squared deviations of the log amounts."""

    min_rows: int = MIN_FLAGGABLE_GROUP_SIZE
    min_gain: float = 1.0
    min_share: float = 0.25


DEFAULT_SPLIT_CRITERIA = SplitCriteria()


def segment_by_change_points(
    transactions: DataFrame,
    criteria: SplitCriteria = DEFAULT_SPLIT_CRITERIA,
    small_group: int = SMALL_GROUP,
) -> DataFrame:
    """Return one row per account segment with a stable log amount, defined as ln(1 + |amount|).

    Segments are split recursively at the point that reduces the cost most, taking the earliest on ties.
    Accounts with up to `small_group` rows need a single shuffle; larger ones need one distributed
    pass per recursion level.
    """
    rows = materialize(transactions.select("account_id", *TIME_ORDER, "amount"))
    small_accounts, large_accounts = split_by_group_size(rows, ACCOUNT_KEY, small_group)
    segments = _segment_arrays(small_accounts, criteria)
    if large_accounts is not None:
        segments = segments.unionByName(_segment_iteratively(large_accounts, criteria))
    # Each split removes a minimum fraction of the cost, so even a large account has few segments.
    segment_no = F.row_number().over(Window.partitionBy("account_id").orderBy("start"))
    return segments.select(
        "account_id",
        segment_no.alias("segment_no"),
        "first_row_id",
        "txn_count",
        "mean_amount",
    )


def _segment_arrays(df: DataFrame, criteria: SplitCriteria) -> DataFrame:
    """Segment accounts in NumPy, flattening each Arrow batch and running one vectorized pass per recursion level."""
    min_rows, min_gain, min_share = astuple(criteria)

    def find_best_splits(log_amounts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sizes = np.diff(starts, append=len(log_amounts))
        indices = np.arange(len(log_amounts))
        centred = log_amounts - np.repeat(
            np.add.reduceat(log_amounts, starts) / sizes, sizes
        )
        left_size = indices - np.repeat(starts, sizes)
        size = np.repeat(sizes, sizes)
        prefix_sums = np.cumsum(centred) - centred
        gains = (
            (prefix_sums - np.repeat(prefix_sums[starts], sizes)) ** 2
            * size
            / np.maximum(left_size * (size - left_size), 1)
        )
        gains[np.minimum(left_size, size - left_size) < min_rows] = 0
        best_gains = np.maximum.reduceat(gains, starts)
        costs = np.add.reduceat(centred * centred, starts)
        earliest_splits = np.minimum.reduceat(
            np.where(
                gains >= _TIE_TOLERANCE_FACTOR * np.repeat(best_gains, sizes),
                indices,
                len(log_amounts),
            ),
            starts,
        )
        return earliest_splits[best_gains > np.maximum(min_gain, min_share * costs)]

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            history = batch["history"].flatten()
            sizes = batch["history"].value_lengths().to_numpy()
            amounts = history.field("amount").to_numpy()
            account_offsets = np.cumsum(sizes) - sizes
            log_amounts = np.log1p(np.abs(amounts))
            starts = account_offsets
            while len(splits := find_best_splits(log_amounts, starts)):
                starts = np.union1d(starts, splits)
            account_indices = np.searchsorted(account_offsets, starts, "right") - 1
            counts = np.diff(starts, append=len(amounts))
            yield pa.record_batch(
                {
                    "account_id": batch["account_id"].take(account_indices),
                    "start": starts - account_offsets[account_indices],
                    "first_row_id": history.field("row_id").take(starts),
                    "txn_count": counts,
                    "mean_amount": np.add.reduceat(amounts, starts) / counts,
                }
            )

    history = F.sort_array(F.collect_list(F.struct(*TIME_ORDER, "amount"))).alias(
        "history"
    )
    schema = "account_id string, start bigint, first_row_id bigint, txn_count bigint, mean_amount double"
    return df.groupBy("account_id").agg(history).mapInArrow(segment_batches, schema)


def _segment_iteratively(df: DataFrame, criteria: SplitCriteria) -> DataFrame:
    """Segment large accounts using prefix sums, so each row's split gain can be computed from that row alone.

    Each row holds its segment's `start` and `end` positions and the prefix sums of the log amount at both.
    The sums are decimals so that subtracting two large values stays exact.
    """
    log_amount = F.log1p(F.abs("amount"))
    one = F.lit(1)
    log_amount_decimal = log_amount.cast("decimal(19, 16)")
    series = Series.of(df, ACCOUNT_KEY, TIME_ORDER).with_sums(
        {"position": one, "sum_before": log_amount_decimal},
        whole={"end": one, "sum_at_end": log_amount_decimal},
    )
    pending = materialize(
        series.to_frame().withColumns(
            {"start": F.lit(0).cast("long"), "sum_at_start": F.lit(0)}
        )
    )

    final_segments = []
    while True:
        segments = materialize(_evaluate_segments(pending, log_amount, criteria))
        final_segments.append(
            segments.where(~F.col("is_cut")).drop("best_gain", "is_cut")
        )
        to_split = segments.where("is_cut").select(
            *_SEGMENT_KEY, "txn_count", "best_gain"
        )
        if to_split.isEmpty():
            release(pending)
            return reduce(DataFrame.union, final_segments)
        candidates = join_groups(
            pending,
            to_split,
            _SEGMENT_KEY,
            "txn_count",
            where=_compute_split_gain(criteria)
            >= _TIE_TOLERANCE_FACTOR * F.col("best_gain"),
        )
        earliest_split = F.min(F.struct("position", "sum_before")).alias("cut")
        splits = materialize(
            candidates.groupBy(*_SEGMENT_KEY, "txn_count").agg(earliest_split)
        )
        previous = pending
        pending = materialize(_apply_splits(pending, splits))
        release(previous, splits)


def _compute_split_gain(criteria: SplitCriteria) -> Column:
    """Return the cost reduction from splitting just before the row, or null if either side has too few rows."""
    left_size = F.col("position") - F.col("start")
    right_size = F.col("end") - F.col("position")
    left_sum = F.col("sum_before") - F.col("sum_at_start")
    right_sum = F.col("sum_at_end") - F.col("sum_before")
    mean_diff = (
        left_sum.cast("double") / left_size - right_sum.cast("double") / right_size
    )
    return F.when(
        F.least(left_size, right_size) >= criteria.min_rows,
        mean_diff * mean_diff * left_size * right_size / (left_size + right_size),
    )


def _evaluate_segments(
    df: DataFrame, log_amount: Column, criteria: SplitCriteria
) -> DataFrame:
    """Compute each segment's summary statistics, its `best_gain` and whether to split it (`is_cut`)."""
    best_gain = F.max(_compute_split_gain(criteria))
    cost = F.var_pop(log_amount) * F.count("*")
    return df.groupBy(*_SEGMENT_KEY).agg(
        F.min_by("row_id", "position").alias("first_row_id"),
        F.count("*").alias("txn_count"),
        F.avg("amount").alias("mean_amount"),
        best_gain.alias("best_gain"),
        F.coalesce(
            best_gain > F.greatest(F.lit(criteria.min_gain), criteria.min_share * cost),
            F.lit(False),
        ).alias("is_cut"),
    )


def _apply_splits(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each row of a split segment to its left or right subsegment, dropping rows of unsplit segments."""
    is_left = F.col("position") < F.col("cut.position")
    new_bounds = {
        "start": F.when(is_left, F.col("start")).otherwise(F.col("cut.position")),
        "sum_at_start": F.when(is_left, F.col("sum_at_start")).otherwise(
            F.col("cut.sum_before")
        ),
        "end": F.when(is_left, F.col("cut.position")).otherwise(F.col("end")),
        "sum_at_end": F.when(is_left, F.col("cut.sum_before")).otherwise(
            F.col("sum_at_end")
        ),
    }
    affected = join_groups(df, splits, _SEGMENT_KEY, "txn_count").where(
        F.col("cut").isNotNull()
    )
    return affected.withColumns(new_bounds).select(*df.columns)
