"""Streaming jobs that incrementally maintain tables from raw transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.clock import HOUR, period_start
from ledgersift.functions.moments import Moments
from ledgersift.operators.versions import earliest_per_key
from ledgersift.sources.store import Batch, Table
from ledgersift.sources.tables import PARSED_AMOUNT_TRANSACTION_SCHEMA
from ledgersift.streaming.job import StreamJob
from ledgersift.transactions.cleaning import with_valid_amounts, with_valid_times
from ledgersift.transactions.detector import ACCOUNT_KEY, AMOUNT_THRESHOLD
from ledgersift.workspace import materialize


class TransactionDeduplicator(StreamJob):
    """Deduplicates by `transaction_id`, keeping the first valid row. Valid rows with a null ID are all kept.

    Batches must arrive in `row_id` order. Seen IDs are stored in a separate sorted table and never
    expire. Spark's built-in streaming deduplication would keep an arbitrary row of a batch, not the first.
    """

    output = Table("transactions", f"row_id bigint, {PARSED_AMOUNT_TRANSACTION_SCHEMA}")
    seen_ids = Table("seen_ids", "transaction_id string", sorted_by=("transaction_id",))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_valid_amounts(stream).select(*self.output.columns)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        key = ["transaction_id"]
        has_id = F.col("transaction_id").isNotNull()
        seen_ids = self.store.read_matching(self.seen_ids, batch_df.where(has_id), key)
        new_df = materialize(
            earliest_per_key(batch_df.where(has_id), key, ["row_id"]).join(
                seen_ids, key, "left_anti"
            )
        )
        batch.append(self.seen_ids, new_df)
        batch.append(self.output, new_df.unionByName(batch_df.where(~has_id)))


class AccountProfiles(StreamJob):
    """Maintains one profile per account with a stateful aggregation, upserting the profiles each batch changes."""

    output = Table(
        "profiles",
        "account_id string, txn_count bigint, mean_amount double, sample_deviation double, max_amount double, "
        "last_load_date date",
        key=ACCOUNT_KEY,
    )
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        amount_stats = Moments.of("amount")
        return (
            with_valid_amounts(stream)
            .groupBy("account_id")
            .agg(
                amount_stats.count.alias("txn_count"),
                amount_stats.mean.alias("mean_amount"),
                amount_stats.deviation().alias("sample_deviation"),
                amount_stats.high.alias("max_amount"),
                F.max("load_date").alias("last_load_date"),
            )
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.upsert(self.output, batch_df)


class HourlyTotals(StreamJob):
    """Maintains counts and totals by event-time hour and transaction type.

    Rows loaded before their event date, or more than `allowed_delay_days` after it, are quarantined.
    Lateness is based on each row's `load_date`, because a watermark would make the result depend on
    batch boundaries and would silently drop rows.
    """

    output = Table(
        "hours",
        "hour_start timestamp_ntz, transaction_type string, txn_count bigint, total_amount double, "
        "high_amounts bigint",
        key=("hour_start", "transaction_type"),
    )
    side_table = Table(
        "set_aside",
        "row_id bigint, load_date date, txn_time timestamp_ntz, transaction_id string, account_id string, "
        "amount double, transaction_type string, delay_days int",
    )
    allowed_delay_days = 3

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows: late arrivals and future-dated rows (negative `delay_days`)."""
        return self.store.read(self.side_table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay_days = F.datediff("load_date", F.col("txn_time").cast("date"))
        valid_df = with_valid_times(with_valid_amounts(stream))
        return valid_df.withColumn("delay_days", delay_days).select(
            *self.side_table.columns
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        is_on_time = F.col("delay_days").between(0, self.allowed_delay_days)
        batch.append(self.side_table, batch_df.where(~is_on_time))

        batch_totals = (
            batch_df.where(is_on_time)
            .groupBy(
                period_start(F.col("txn_time"), HOUR).alias("hour_start"),
                "transaction_type",
            )
            .agg(
                F.count("*").alias("txn_count"),
                F.sum("amount").alias("total_amount"),
                F.count_if(F.col("amount") > AMOUNT_THRESHOLD).alias("high_amounts"),
            )
        )
        key = self.output.key
        combined_df = batch_totals.unionByName(
            self.store.read_matching(self.output, batch_totals, key)
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in batch_totals.columns if name not in key
        )
        batch.upsert(self.output, combined_df.groupBy(*key).agg(*sum_exprs))
