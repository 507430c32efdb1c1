"""Maintains a table of bars, incrementally updating the moving average as new, late and revised bars arrive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.bars.cleaning import (
    BAR_KEY,
    SYMBOL_KEY,
    get_latest_revisions,
    with_finite_prices,
)
from ledgersift.operators.joins import count_and_join_groups
from ledgersift.operators.pruning import build_pruning_filter
from ledgersift.operators.smoothing import MOVING_AVERAGE_ROWS, with_moving_average
from ledgersift.operators.versions import latest_per_key
from ledgersift.sources.store import Batch, Store, Table
from ledgersift.sources.tables import BAR_SCHEMA
from ledgersift.workspace import materialize

# Spark can skip Parquet pages by date but not by timestamp_ntz, so the date is part of the key.
BARS_TABLE = Table(
    "bars",
    f"symbol string, {BAR_SCHEMA}, bar_id bigint, moving_avg double, bar_date date",
    key=(*BAR_KEY, "bar_date"),
    sorted_by=("symbol", "bar_date"),
)

# Initial search range for neighbouring bars on each side of a batch, wide enough to span a long weekend.
NEIGHBOUR_SEARCH_INTERVAL = "INTERVAL 4 DAYS"
_NEIGHBOUR_ROWS = MOVING_AVERAGE_ROWS - 1


class BarTable:
    """Stores the bar with the highest `bar_id` per symbol and time, regardless of how the feed is batched."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = Store(spark, folder)

    def upsert(self, feed: DataFrame, batch_id: str) -> None:
        """Upsert a batch of bars, writing only those bars and the stored bars whose moving average changes."""
        self.store.apply(batch_id, lambda batch: self._process(feed, batch))

    def bars(self) -> DataFrame:
        """Return the stored bars with their `moving_avg`."""
        return self.store.read(BARS_TABLE).drop("bar_date")

    def _process(self, feed: DataFrame, batch: Batch) -> None:
        incoming_bars = with_finite_prices(feed).where(F.col("bar_time").isNotNull())
        updates = get_latest_revisions(incoming_bars).withColumns(
            {"is_stored": F.lit(False), "is_affected": F.lit(True)}
        )
        candidates = updates.unionByName(
            self._neighbours(incoming_bars), allowMissingColumns=True
        )
        latest_bars = materialize(
            latest_per_key(candidates, BAR_KEY, ["bar_id", "is_stored"])
        )

        recomputed_df = with_moving_average(
            latest_bars, SYMBOL_KEY, ["bar_time"], "close_price", name="fresh_avg"
        )
        is_changed = ~F.col("is_stored") | ~F.col("fresh_avg").eqNullSafe(
            F.col("moving_avg")
        )
        output_columns = {
            "moving_avg": F.col("fresh_avg"),
            "bar_date": F.col("bar_time").cast("date"),
        }
        batch.upsert(
            BARS_TABLE,
            recomputed_df.where(F.col("is_affected") & is_changed).withColumns(
                output_columns
            ),
        )

    def _neighbours(self, incoming_bars: DataFrame) -> DataFrame:
        """Return the stored bars in each symbol's incoming time range, plus adjacent bars sharing a window frame.

        A side is scanned beyond `NEIGHBOUR_SEARCH_INTERVAL` only for symbols with too few bars within that interval.
        """
        bar_time = F.col("bar_time")
        min_time = F.col("first")
        max_time = F.col("last")
        margin = F.expr(NEIGHBOUR_SEARCH_INTERVAL)
        time_ranges = materialize(
            incoming_bars.groupBy("symbol").agg(
                F.min(bar_time).alias("first"), F.max(bar_time).alias("last")
            )
        )
        nearby_bars = materialize(
            self._stored_between(time_ranges, min_time - margin, max_time + margin)
        )
        count_exprs = F.count_if(bar_time < min_time).alias("before"), F.count_if(
            bar_time > max_time
        ).alias("after")
        neighbour_counts = materialize(
            time_ranges.join(
                nearby_bars.groupBy("symbol").agg(*count_exprs), "symbol", "left"
            ).fillna(0)
        )
        fallback_before = self._stored_between(
            neighbour_counts.where(F.col("before") < _NEIGHBOUR_ROWS),
            None,
            min_time - margin,
        )
        fallback_after = self._stored_between(
            neighbour_counts.where(F.col("after") < _NEIGHBOUR_ROWS),
            max_time + margin,
            None,
        )

        def select_nearest(bars: DataFrame, order: Column) -> DataFrame:
            ranked_df = bars.withColumn(
                "rank", F.row_number().over(Window.partitionBy("symbol").orderBy(order))
            )
            return ranked_df.where(F.col("rank") <= _NEIGHBOUR_ROWS).drop("rank")

        preceding_bars = select_nearest(
            nearby_bars.where(bar_time < min_time).union(fallback_before),
            bar_time.desc(),
        )
        following_bars = select_nearest(
            nearby_bars.where(bar_time > max_time).union(fallback_after), bar_time
        )
        stored_bars = (
            nearby_bars.where(bar_time.between(min_time, max_time))
            .union(preceding_bars)
            .union(following_bars)
        )
        return stored_bars.withColumns(
            {"is_stored": F.lit(True), "is_affected": bar_time >= min_time}
        ).drop("first", "last")

    def _stored_between(
        self, time_ranges: DataFrame, start: Column | None, end: Column | None
    ) -> DataFrame:
        """Read the stored bars in [`start`, `end`) for the symbols in `time_ranges`. None means unbounded."""
        in_range = F.col("first").isNotNull()
        if start is not None:
            in_range &= F.col("bar_time") >= start
        if end is not None:
            in_range &= F.col("bar_time") < end
        date_bounds = tuple(
            None if bound is None else bound.cast("date") for bound in (start, end)
        )
        stored_bars = (
            self.store.read(BARS_TABLE)
            .where(
                build_pruning_filter(time_ranges, SYMBOL_KEY, {"bar_date": date_bounds})
            )
            .drop("bar_date")
        )
        return count_and_join_groups(
            stored_bars,
            time_ranges.select("symbol", "first", "last"),
            SYMBOL_KEY,
            in_range,
        )
