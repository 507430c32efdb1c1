"""Streaming jobs that incrementally maintain tables from price bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.bars.charts import direction
from ledgersift.bars.cleaning import (
    SYMBOL_KEY,
    filter_complete_bars,
    get_latest_revisions,
    with_finite_prices,
)
from ledgersift.bars.resampling import ohlcv_aggregates
from ledgersift.operators.series import Series
from ledgersift.operators.smoothing import MOVING_AVERAGE_ROWS, with_moving_average
from ledgersift.sources.store import Batch, Table
from ledgersift.sources.tables import PRICE_SCHEMA, SCHEMAS
from ledgersift.streaming.job import StreamJob
from ledgersift.workspace import materialize

_CLOSE_SCHEMA = "bar_time timestamp_ntz, bar_id bigint, close_price double"


class MovingAverages(StreamJob):
    """Emits a moving average per symbol as bars arrive. Batches must arrive in `bar_id` order.

    A bar is accepted only if its timestamp is later than that of every previous bar for the symbol, so
    the output is append-only. State is limited to the last few accepted bars per symbol.
    """

    output = Table("averages", f"symbol string, {_CLOSE_SCHEMA}, moving_avg double")
    side_table = Table("set_aside", SCHEMAS["price_bars"])
    memory = Table(
        "last_bars",
        f"symbol string, bars array<struct<{_CLOSE_SCHEMA}>>",
        key=SYMBOL_KEY,
    )

    def set_aside(self) -> DataFrame:
        """Return the bars quarantined for a late, duplicate or null timestamp."""
        return self.store.read(self.side_table)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        state_df = self.store.read_matching(self.memory, batch_df, SYMBOL_KEY)
        bars = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            state_df.select("symbol", F.inline("bars"), F.lit(False).alias("is_new")),
            allowMissingColumns=True,
        )
        running_max_df = (
            Series.of(bars, SYMBOL_KEY, ["bar_id"])
            .with_earlier_max("newest", F.col("bar_time"))
            .to_frame()
        )
        is_in_order = F.coalesce(
            F.col("bar_time") > F.col("newest"), F.col("bar_time").isNotNull()
        )
        flagged_df = materialize(running_max_df.withColumn("is_accepted", is_in_order))
        batch.append(self.side_table, flagged_df.where(~F.col("is_accepted")))

        accepted_df = with_finite_prices(flagged_df.where("is_accepted"))
        batch.append(
            self.output,
            with_moving_average(
                accepted_df, SYMBOL_KEY, ["bar_id"], "close_price"
            ).where("is_new"),
        )

        recency_rank = F.row_number().over(
            Window.partitionBy("symbol").orderBy(F.desc("bar_id"))
        )
        recent_bars = accepted_df.withColumn("recency", recency_rank).where(
            F.col("recency") < MOVING_AVERAGE_ROWS
        )
        bars_array = F.collect_list(
            F.struct("bar_time", "bar_id", "close_price")
        ).alias("bars")
        batch.upsert(self.memory, recent_bars.groupBy("symbol").agg(bars_array))


class DailyCandles(StreamJob):
    """Maintains one candle per symbol and day. Bars and their revisions may arrive in any order.

    A revision can lower a high, which a running aggregate cannot retract. The job therefore stores all
    complete bars and recomputes the days affected by each batch.
    """

    output = Table(
        "candles",
        f"symbol string, bar_date date, {PRICE_SCHEMA}, volume bigint, direction string",
        key=("symbol", "bar_date"),
    )
    history = Table(
        "bars",
        f"{SCHEMAS['price_bars']}, bar_date date",
        sorted_by=("bar_date", "symbol"),
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_complete_bars(stream).withColumn(
            "bar_date", F.col("bar_time").cast("date")
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        key = self.output.key
        batch.append(self.history, batch_df)
        stored_bars = self.store.read_matching(self.history, batch_df, key)
        candles = (
            get_latest_revisions(batch_df.unionByName(stored_bars))
            .groupBy(*key)
            .agg(*ohlcv_aggregates("bar_time"))
        )
        batch.upsert(self.output, candles.withColumn("direction", direction()))
