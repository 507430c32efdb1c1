"""Iterative sigma clipping to remove outliers from baselines, including those masked by larger outliers."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.moments import Moments
from ledgersift.operators.group_sizes import SMALL_GROUP, split_by_group_size
from ledgersift.operators.joins import join_groups
from ledgersift.operators.rules import ROUNDING_TOLERANCE
from ledgersift.transactions.detector import ACCOUNT_KEY, Z_THRESHOLD
from ledgersift.workspace import materialize


def compute_sigma_clipped_profiles(
    transactions: DataFrame,
    max_rounds: int = 10,
    z_limit: float = Z_THRESHOLD,
    small_group: int = SMALL_GROUP,
) -> DataFrame:
    """Compute each account's mean and sample standard deviation after iterative sigma clipping.

    Each round removes the rows more than `z_limit` standard deviations from the mean of the remaining
    rows. `rounds` counts the rounds that removed at least one row. Accounts with up to `small_group` rows
    need a single shuffle; only larger ones need a distributed pass per round.
    """
    if z_limit < 1:
        raise ValueError(
            "A limit below one deviation could remove every row of an account."
        )
    small_df, large_df = split_by_group_size(
        transactions.select("row_id", "account_id", "amount"), ACCOUNT_KEY, small_group
    )
    threshold = z_limit + ROUNDING_TOLERANCE
    profiles = _clip_arrays(small_df, max_rounds, threshold)
    return (
        profiles
        if large_df is None
        else profiles.unionByName(_clip_iteratively(large_df, max_rounds, threshold))
    )


def _clip_arrays(df: DataFrame, max_rounds: int, threshold: float) -> DataFrame:
    def clip_once(state: Column, _: Column) -> Column:
        def is_outlier(amount: Column) -> Column:
            return F.abs(amount - state.mean) > threshold * state.deviation

        has_outliers = is_outlier(F.element_at(state.kept, 1)) | is_outlier(
            F.element_at(state.kept, -1)
        )
        inliers = F.filter(state.kept, lambda amount: ~is_outlier(amount))
        return F.when(
            has_outliers,
            _evaluate_once(
                inliers, lambda amounts: _build_stats_struct(amounts, state.rounds + 1)
            ),
        ).otherwise(state)

    account_amounts = df.groupBy("account_id").agg(
        F.sort_array(F.collect_list("amount")).alias("amounts")
    )
    final_state = F.aggregate(
        F.array_repeat(F.lit(0), max_rounds),
        _build_stats_struct(F.col("amounts"), F.lit(0)),
        clip_once,
    )
    inlier_count = F.size("last.kept").cast("long")
    return account_amounts.withColumn("last", final_state).select(
        "account_id",
        "last.rounds",
        inlier_count.alias("kept"),
        (F.size("amounts") - inlier_count).alias("removed"),
        F.col("last.mean").alias("clipped_mean"),
        F.col("last.deviation").alias("clipped_deviation"),
    )


def _build_stats_struct(amounts: Column, rounds: Column) -> Column:
    """Build a struct of pre-sorted `amounts`, their mean and sample standard deviation (exactly 0 for equal amounts)."""
    zero = F.lit(0.0)
    min_amount = F.element_at(amounts, 1)
    count = F.size(amounts)

    def build_struct(mean: Column) -> Column:
        sum_of_squares = F.aggregate(
            amounts, zero, lambda acc, amount: acc + (amount - mean) * (amount - mean)
        )
        stddev = F.sqrt(F.try_divide(sum_of_squares, count - 1))
        return F.struct(
            amounts.alias("kept"),
            rounds.alias("rounds"),
            mean.alias("mean"),
            stddev.alias("deviation"),
        )

    mean_amount = F.aggregate(amounts, zero, lambda acc, amount: acc + amount) / count
    return _evaluate_once(
        F.when(min_amount < F.element_at(amounts, -1), mean_amount).otherwise(
            min_amount
        ),
        build_struct,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of once per element in a nested lambda."""
    return F.transform(F.array(value), func)[0]


def _clip_iteratively(df: DataFrame, max_rounds: int, threshold: float) -> DataFrame:
    """Sigma-clip with one distributed pass per round.

    The inliers always form a single interval, so each account's state is one row of moments.
    """
    inlier_stats = Moments.named("kept")
    amount = F.col("amount")
    lower_bound = F.greatest(
        inlier_stats.low,
        F.nanvl(
            inlier_stats.mean - threshold * inlier_stats.deviation(), inlier_stats.low
        ),
    )
    upper_bound = F.least(
        inlier_stats.high, inlier_stats.mean + threshold * inlier_stats.deviation()
    )
    has_outliers = (lower_bound > inlier_stats.low) | (upper_bound < inlier_stats.high)

    remaining_df, finished_dfs = df, []
    for iteration in range(max_rounds + 1):
        account_stats = materialize(
            remaining_df.groupBy("account_id").agg(
                F.count("*").alias("rows"), *Moments.of(amount).aliased("kept")
            )
        )
        should_continue = has_outliers & F.lit(iteration < max_rounds)
        finished_dfs.append(
            account_stats.where(~should_continue).withColumn("rounds", F.lit(iteration))
        )
        bounds = account_stats.where(should_continue).select(
            "account_id",
            "rows",
            lower_bound.alias("floor"),
            upper_bound.alias("ceiling"),
        )
        if bounds.isEmpty():
            break
        joined_df = join_groups(df, bounds, ACCOUNT_KEY, "rows").where(
            F.col("rows").isNotNull()
        )
        remaining_df = joined_df.withColumn(
            "amount", F.when(amount.between(F.col("floor"), F.col("ceiling")), amount)
        )

    return reduce(DataFrame.union, finished_dfs).select(
        "account_id",
        "rounds",
        inlier_stats.count.alias("kept"),
        (F.col("rows") - inlier_stats.count).alias("removed"),
        inlier_stats.mean.alias("clipped_mean"),
        inlier_stats.deviation().alias("clipped_deviation"),
    )
