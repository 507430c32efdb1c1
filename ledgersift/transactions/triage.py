"""Ranking, grouping and sampling of anomalies for analyst review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.clock import (
    DAY,
    HOUR,
    minutes_between,
    month_start,
    period_start,
)
from ledgersift.operators.joins import join_groups, with_partition_id
from ledgersift.operators.series import Series
from ledgersift.operators.time_windows import window_sums
from ledgersift.transactions.cleaning import with_valid_times
from ledgersift.transactions.detector import ACCOUNT_KEY, SAMPLE_DETECTOR, Detector
from ledgersift.transactions.patterns import TIME_ORDER
from ledgersift.workspace import materialize


def build_review_queue(
    transactions: DataFrame, top_n: int = 20, detector: Detector = SAMPLE_DETECTOR
) -> DataFrame:
    """Return the `top_n` anomalies by absolute z-score for each load date.

    Scores are rounded to six decimals so that floating-point error does not affect the order. Spark keeps
    only each task's top rows before the shuffle.
    """
    priority_window = Window.partitionBy("load_date").orderBy(
        F.round(F.abs("zscore"), 6).desc(), F.desc("amount"), "row_id"
    )
    ranked = detector.detect(transactions).withColumn(
        "queue_no", F.row_number().over(priority_window)
    )
    return ranked.where(F.col("queue_no") <= top_n).select(
        "load_date",
        "queue_no",
        "row_id",
        "transaction_id",
        "account_id",
        "amount",
        "zscore",
    )


def rank_accounts_by_risk(
    transactions: DataFrame, detector: Detector = SAMPLE_DETECTOR
) -> DataFrame:
    """Rank accounts with anomalies by flagged amount, and compute their cumulative share of the total.

    Amounts are summed in whole cents to keep the sums exact, so equal totals share a rank.
    """
    if detector.keys != ACCOUNT_KEY:
        raise ValueError("Accounts are ranked by a detector that judges per account.")
    cents = F.rint(F.round(F.abs("amount"), 2) * 100)
    account_totals = materialize(
        detector.detect(transactions)
        .groupBy("account_id")
        .agg(
            F.max("baseline_count").alias("txn_count"),
            F.count("*").alias("anomalies"),
            F.sum(cents).alias("cents"),
        )
    )
    tie_groups = (
        account_totals.groupBy("cents")
        .agg(F.count("*").alias("tied"))
        .withColumn("place", -F.col("cents"))
    )
    group_cents = F.col("cents") * F.col("tied")
    running_totals = Series.of(tie_groups, [], ["place"]).with_sums(
        {"accounts_ahead": F.col("tied"), "money_ahead": group_cents},
        whole={"all_money": group_cents},
    )
    cumulative_share = F.try_divide(
        F.col("money_ahead") + group_cents, F.col("all_money")
    )
    return join_groups(
        with_partition_id(account_totals), running_totals.to_frame(), ["cents"], "tied"
    ).select(
        "account_id",
        "txn_count",
        "anomalies",
        (F.col("cents") / 100).alias("flagged_amount"),
        (F.col("accounts_ahead") + 1).alias("risk_rank"),
        F.coalesce(cumulative_share, F.lit(0.0)).alias("cumulative_share"),
    )


def sessionize_anomalies(
    transactions: DataFrame,
    gap_minutes: int = HOUR,
    detector: Detector = SAMPLE_DETECTOR,
) -> DataFrame:
    """Group each account's anomalies into sessions, starting a new one after a gap longer than `gap_minutes`."""
    detected = detector.detect(transactions).select(
        "row_id", "account_id", "txn_time", "amount", "merchant"
    )
    anomalies = materialize(
        with_valid_times(detected).withColumn(
            "slot", period_start(F.col("txn_time"), gap_minutes)
        )
    )

    # A gap-sized time bucket cannot span two sessions, so only buckets are sorted. The date range bounds their count.
    time_buckets = anomalies.groupBy("account_id", "slot").agg(
        F.min("txn_time").alias("first"),
        F.max("txn_time").alias("last"),
        F.count("*").alias("rows"),
    )
    bucket_window = Window.partitionBy("account_id").orderBy("slot")
    is_new_session = (
        minutes_between(F.lag("last").over(bucket_window), F.col("first")) > gap_minutes
    )
    bucket_sessions = time_buckets.withColumn("after_pause", is_new_session).select(
        "account_id",
        "slot",
        "rows",
        F.count_if("after_pause").over(bucket_window).alias("episode"),
    )
    return (
        join_groups(anomalies, bucket_sessions, ["account_id", "slot"], "rows")
        .groupBy("account_id", "episode")
        .agg(
            F.min("txn_time").alias("started_at"),
            F.max("txn_time").alias("ended_at"),
            F.count("*").alias("anomalies"),
            F.sum("amount").alias("total_amount"),
            F.count_distinct("merchant").alias("merchants"),
        )
        .drop("episode")
    )


def get_anomalies_with_context(
    transactions: DataFrame,
    lookback: int = 5,
    window_minutes: int = DAY,
    detector: Detector = SAMPLE_DETECTOR,
) -> DataFrame:
    """Enrich anomalies that have a valid time with prior amounts, a nearby transaction count and a new-merchant flag."""
    flagged = detector.flag(transactions).select(
        "account_id", *TIME_ORDER, "amount", "merchant", "is_anomaly"
    )
    valid_rows = materialize(with_valid_times(flagged))

    series = Series.of(valid_rows, ACCOUNT_KEY, TIME_ORDER, lookback=lookback)
    previous_amounts = F.array(
        *(series.lag("amount", offset) for offset in range(lookback, 0, -1))
    )
    anomalies = (
        series.with_columns({"previous": previous_amounts})
        .to_frame()
        .where("is_anomaly")
    )

    sum_exprs = {"nearby": F.lit(1)}
    window_radius = window_minutes
    nearby_counts = materialize(
        window_sums(
            valid_rows,
            ACCOUNT_KEY,
            "txn_time",
            sum_exprs,
            window_radius,
            window_radius,
            F.col("is_anomaly"),
        )
    )
    first_transactions = (
        valid_rows.where(F.col("merchant").isNotNull())
        .groupBy("account_id", "merchant")
        .agg(F.min(F.struct(*TIME_ORDER, "is_anomaly")).alias("first"))
    )
    new_merchant_anomalies = first_transactions.where("first.is_anomaly").select(
        "first.row_id", F.lit(True).alias("is_first")
    )
    return (
        join_groups(anomalies, nearby_counts, ["account_id", "txn_time"], "nearby")
        .join(new_merchant_anomalies, "row_id", "left")
        .select(
            "row_id",
            "account_id",
            "amount",
            F.array_compact("previous").alias("previous_amounts"),
            (F.col("nearby") - 1).alias("nearby_count"),
            F.col("is_first").isNotNull().alias("new_merchant"),
        )
    )


def draw_audit_sample(
    transactions: DataFrame,
    rows_per_stratum: int = 100,
    seed: int = 0,
    detector: Detector = SAMPLE_DETECTOR,
) -> DataFrame:
    """Draw a random sample stratified by load month and anomaly flag, with inverse-probability weights.

    Rows are selected by a hash of `row_id`, so the same `seed` gives the same sample regardless of partitioning.
    """
    stratum_key = ["load_month", "is_anomaly"]
    population = materialize(
        detector.flag(transactions).select(
            "row_id",
            month_start(F.col("load_date")).alias("load_month"),
            "is_anomaly",
            "amount",
        )
    )
    sampling_window = Window.partitionBy(*stratum_key).orderBy(
        F.xxhash64(F.lit(seed), "row_id"), "row_id"
    )
    sampled = population.withColumn(
        "ticket", F.row_number().over(sampling_window)
    ).where(F.col("ticket") <= rows_per_stratum)
    weights = population.groupBy(*stratum_key).agg(
        F.greatest(F.count("*") / rows_per_stratum, F.lit(1.0)).alias("weight")
    )
    return sampled.join(weights, stratum_key).select(*population.columns, "weight")
