"""Detection of suspicious sequences of transactions that may look normal individually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.clock import DAY, HOUR, minutes_between
from ledgersift.operators.joins import join_groups
from ledgersift.operators.series import Series
from ledgersift.operators.time_windows import window_sums
from ledgersift.transactions.cleaning import select_latest_versions
from ledgersift.transactions.detector import ACCOUNT_KEY, AMOUNT_THRESHOLD
from ledgersift.workspace import materialize

TIME_ORDER = ("txn_time", "row_id")


def detect_location_changes(
    transactions: DataFrame, within_minutes: int = HOUR
) -> DataFrame:
    """Find transactions made in a different location at most `within_minutes` after the account's previous one.

    Locations are trimmed and lowercased before comparison. Rows with no account or location are excluded.
    """
    normalized = transactions.select(
        "row_id",
        "account_id",
        "txn_time",
        F.lower(F.trim("txn_location")).alias("txn_location"),
    ).where(F.col("account_id").isNotNull() & (F.col("txn_location") != ""))
    series = Series.of(normalized, ACCOUNT_KEY, TIME_ORDER, lookback=1)
    lag_cols = {
        "previous_row_id": series.lag("row_id"),
        "previous_location": series.lag("txn_location"),
    }
    location_changed = F.col("txn_location") != F.col("previous_location")
    return _filter_by_time_gap(series.with_columns(lag_cols), within_minutes).where(
        location_changed
    )


def detect_duplicate_charges(
    transactions: DataFrame, within_minutes: int = 10
) -> DataFrame:
    """Find charges made at most `within_minutes` after one with the same account, merchant and amount.

    Only the latest version of each transaction is used, so a redelivered row is not a duplicate charge.
    """
    charge_key = ["account_id", "merchant", "amount"]
    charges = (
        transactions.select("transaction_id", *charge_key, *TIME_ORDER)
        .where(F.col("amount") > 0)
        .where(F.col("account_id").isNotNull() & F.col("merchant").isNotNull())
    )
    series = Series.of(
        materialize(select_latest_versions(charges)), charge_key, TIME_ORDER, lookback=1
    )
    with_previous = series.with_columns(
        {"previous_transaction_id": series.lag("transaction_id")}
    )
    return _filter_by_time_gap(with_previous, within_minutes).select(
        "transaction_id",
        "previous_transaction_id",
        *charge_key,
        "txn_time",
        "minutes_apart",
    )


def detect_split_transactions(
    transactions: DataFrame,
    threshold: float = AMOUNT_THRESHOLD,
    min_amount: float = 5_000.0,
    within_minutes: int = DAY,
) -> DataFrame:
    """Detect structuring: large transactions, each at most `threshold`, whose rolling sum per account exceeds it."""
    amount = F.col("amount")
    candidates = materialize(
        transactions.select("row_id", "account_id", "txn_time", "amount").where(
            F.col("account_id").isNotNull()
            & (amount > min_amount)
            & (amount <= threshold)
        )
    )
    sum_exprs = {"piece_count": F.lit(1), "total_amount": amount}
    rolling_totals = window_sums(
        candidates,
        ACCOUNT_KEY,
        "txn_time",
        sum_exprs,
        before=within_minutes - 1,
        after=0,
    )
    over_threshold = materialize(
        rolling_totals.where(F.round("total_amount", 2) > threshold)
    )
    return join_groups(
        candidates, over_threshold, ["account_id", "txn_time"], "piece_count"
    ).where(F.isnotnull("piece_count"))


def _filter_by_time_gap(series: Series, within_minutes: int) -> DataFrame:
    gaps = series.with_columns(
        {"minutes_apart": minutes_between(series.lag("txn_time"), F.col("txn_time"))}
    )
    within_gap = gaps.to_frame().where(F.col("minutes_apart") <= within_minutes)
    return within_gap.withColumn("minutes_apart", F.col("minutes_apart").cast("int"))
