"""Z-score detection with alternative baselines, each addressing a limitation of the whole-account baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.clock import DAY
from ledgersift.functions.moments import Moments
from ledgersift.operators.columns import with_columns_no_pushdown
from ledgersift.operators.group_sizes import SMALL_GROUP, split_by_group_size
from ledgersift.operators.joins import HEAVY_ROWS, join_groups
from ledgersift.operators.medians import with_median
from ledgersift.operators.rules import TIE_MARGIN, exceeds
from ledgersift.operators.time_windows import trailing_moments
from ledgersift.transactions.detector import ACCOUNT_KEY, Z_THRESHOLD, Detector
from ledgersift.workspace import materialize

PEER_DETECTOR = Detector(keys=("merchant", "transaction_type"))

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normally distributed values.
MAD_SCALE_FACTOR = 1.4826

# A standard deviation of daily totals below this is floating-point error from summation.
MIN_DAILY_STDDEV = 1e-6


def detect_peer_group_anomalies(
    transactions: DataFrame, detector: Detector = PEER_DETECTOR
) -> DataFrame:
    """Detect anomalies among transactions with the same merchant and type. Requires no account history."""
    peer_stats = Moments.named("baseline")
    return detector.detect(transactions).select(
        "row_id",
        *detector.keys,
        "amount",
        peer_stats.count.alias("peer_count"),
        peer_stats.mean.alias("peer_mean"),
        "zscore",
        "anomaly_types",
    )


def detect_trailing_window_anomalies(
    transactions: DataFrame,
    days: int = 30,
    min_rows: int = 10,
    z_limit: float = Z_THRESHOLD,
) -> DataFrame:
    """Detect outliers against the account's trailing window of `days` days, avoiding look-ahead bias.

    Rows in the same minute are excluded from each other's baseline. `txn_time` must already be parsed.
    """
    df = transactions.select("row_id", "account_id", "txn_time", "amount")
    minute = Moments.named("minute")
    trailing = Moments.named("trailing")
    has_outlier = exceeds(
        F.greatest(trailing.zscore(minute.high), -trailing.zscore(minute.low)), z_limit
    )
    minute_stats = trailing_moments(df, ACCOUNT_KEY, "txn_time", "amount", days * DAY)
    # Also keep high-volume minutes so that the join can handle them as skewed keys.
    candidates = materialize(
        minute_stats.where(
            ((trailing.count >= min_rows) & has_outlier) | (minute.count >= HEAVY_ROWS)
        )
    )
    zscore = trailing.zscore(F.col("amount"))
    is_outlier = (trailing.count >= min_rows) & exceeds(F.abs(zscore), z_limit)
    return join_groups(
        df, candidates, ["account_id", "txn_time"], "minute_count", where=is_outlier
    ).select(
        *df.columns,
        trailing.count.alias("baseline_count"),
        trailing.mean.alias("baseline_mean"),
        zscore.alias("zscore"),
    )


def detect_leave_one_out_anomalies(
    transactions: DataFrame, min_rows: int = 5, z_limit: float = Z_THRESHOLD
) -> DataFrame:
    """Detect outliers against the account's other rows, so that an outlier cannot inflate its own baseline.

    Subtracting a very large amount from the account's moments would cause catastrophic cancellation. The min
    and max are therefore counted separately from the interior amounts, and excluded by not merging them in.
    """
    df = transactions.select("row_id", "account_id", "amount")
    amount = F.col("amount")
    min_amount = F.col("low")
    max_amount = F.col("high")
    amount_ranges = df.groupBy("account_id").agg(
        F.count("*").alias("rows"),
        F.min(amount).alias("low"),
        F.max(amount).alias("high"),
    )
    account_stats = (
        join_groups(df, amount_ranges, ACCOUNT_KEY, "rows")
        .where(F.col("rows") > min_rows)
        .groupBy("account_id", "rows", "low", "high")
        .agg(
            F.count_if(amount == min_amount).alias("lows"),
            F.count_if(amount == max_amount).alias("highs"),
            *Moments.of(
                F.when((min_amount < amount) & (amount < max_amount), amount)
            ).aliased("inner"),
        )
    )

    other_min_stats = Moments.of_copies(
        min_amount, F.col("lows") - (amount == min_amount).cast("int")
    )
    other_max_stats = Moments.of_copies(
        max_amount, F.col("highs") - (amount == max_amount).cast("int")
    )
    interior_amount = F.when((min_amount < amount) & (amount < max_amount), amount)
    baseline = Moments.named("other")
    baseline_df = (
        join_groups(df, materialize(account_stats), ACCOUNT_KEY, "rows")
        .select("*", *other_min_stats.merge(other_max_stats).aliased("ends"))
        .select(
            "*", *Moments.named("ends").merge(Moments.named("inner")).aliased("rest")
        )
        .select(
            *df.columns,
            *Moments.named("rest").without(interior_amount).aliased("other"),
        )
    )
    outliers = with_columns_no_pushdown(
        baseline_df, {"zscore": baseline.zscore(amount)}
    ).where(exceeds(F.abs("zscore"), z_limit))
    default_zscore = baseline.merge(Moments.of_copies(amount, F.lit(1))).zscore(amount)
    return outliers.select(
        *df.columns,
        "other_count",
        baseline.mean.alias("other_mean"),
        "zscore",
        (~exceeds(F.abs(default_zscore), z_limit)).alias("missed_by_default"),
    )


def detect_mad_anomalies(
    transactions: DataFrame,
    z_limit: float = Z_THRESHOLD,
    small_group: int = SMALL_GROUP,
) -> DataFrame:
    """Detect outliers using each account's exact median and MAD, which are robust to a few extreme amounts.

    An account where over half the amounts are equal has a MAD of zero and yields no rows. Accounts with up
    to `small_group` rows need a single shuffle; larger ones use distributed ranking.
    """
    small_df, large_df = split_by_group_size(
        transactions.select("row_id", "account_id", "amount"), ACCOUNT_KEY, small_group
    )
    deviation = F.col("amount") - F.col("median_amount")
    account_window = Window.partitionBy("account_id")
    mad_df = small_df.withColumn(
        "median_amount", F.median("amount").over(account_window)
    ).withColumn("median_deviation", F.median(F.abs(deviation)).over(account_window))
    if large_df is not None:
        median_df = with_median(
            large_df, ACCOUNT_KEY, F.col("amount"), "row_id", "median_amount"
        )
        mad_df = mad_df.unionByName(
            with_median(
                median_df, ACCOUNT_KEY, F.abs(deviation), "row_id", "median_deviation"
            )
        )
    scored_df = mad_df.withColumn(
        "score", F.try_divide(deviation, MAD_SCALE_FACTOR * F.col("median_deviation"))
    )
    return scored_df.where(exceeds(F.abs("score"), z_limit))


def detect_daily_activity_anomalies(
    transactions: DataFrame, z_limit: float = Z_THRESHOLD
) -> DataFrame:
    """Detect days when an account's count or total is unusually high, even if individual amounts look normal.

    `txn_time` must already be parsed.
    """
    daily_totals = transactions.groupBy(
        "account_id", F.col("txn_time").cast("date").alias("txn_date")
    ).agg(F.count("*").alias("txn_count"), F.sum("amount").alias("total_amount"))
    # Each account has one row per day, so the date range bounds the window partition size.
    account_window = Window.partitionBy("account_id")

    def compute_zscore(metric: str) -> Column:
        stddev = F.nanvl(F.stddev_samp(metric).over(account_window), F.lit(0.0))
        deviation = F.col(metric) - F.avg(metric).over(account_window)
        return F.when(stddev >= MIN_DAILY_STDDEV, deviation / stddev).otherwise(0.0)

    scored_df = daily_totals.withColumns(
        {
            "count_zscore": compute_zscore("txn_count"),
            "total_zscore": compute_zscore("total_amount"),
        }
    )
    return scored_df.where(
        exceeds(F.greatest("count_zscore", "total_zscore"), z_limit, TIE_MARGIN)
    )
