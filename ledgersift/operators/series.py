"""Ordered window functions over series of any length.

`Window.partitionBy(key)` sends a whole series to one task. `Series` first splits every long series
into chunks of consecutive rows and partitions by key and chunk.
Two techniques keep the results exact across chunk boundaries:

* Frames of n preceding rows: each chunk overlaps the end of the previous one by at least n rows.
* Unbounded preceding frames: each chunk is aggregated, and the partial aggregates of earlier
  chunks are carried forward into it.

The number of chunks is bounded regardless of row count (see `cut_points`), so the partial aggregates
can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgersift.functions.moments import Moments
from ledgersift.operators.cut_points import CHUNK_COL, IS_OWNED_COL, with_chunks
from ledgersift.operators.joins import null_safe_join
from ledgersift.operators.running import with_cumulative_moments


@dataclass(frozen=True, eq=False)
class Series:
    """A DataFrame chunked for ordered windows. Create it with `Series.of` and convert back with `to_frame`."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    lookback: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        lookback: int = 0,
    ) -> Series:
        """Split each series in `df` into chunks. This runs one sampling job over `keys` and `order_cols`.

        `df` is evaluated more than once, so its key and order values must be deterministic.
        `order_cols` sort ascending with nulls first and must be unique within a series. Sampling
        hashes the last of them, which should rarely repeat within a series. Without `keys` all rows
        form one series. `lookback` is the maximum number of preceding rows `lag` and `frame` may access.
        """
        return cls(
            with_chunks(df, keys, order_cols, lookback),
            tuple(keys),
            tuple(order_cols),
            lookback,
        )

    @property
    def window(self) -> WindowSpec:
        """Ordered window over the rows of one chunk, overlap rows first."""
        return Window.partitionBy(*self.keys, CHUNK_COL).orderBy(*self.order)

    def frame(self, first: int, last: int = 0) -> WindowSpec:
        """Return the window frame between row offsets `first` and `last`, which must both be 0 or negative."""
        self._check_reach(-first, -last)
        return self.window.rowsBetween(first, last)

    def lag(self, value: Column | str, offset: int = 1) -> Column:
        """Return `value` from `offset` rows earlier in the series."""
        self._check_reach(offset)
        return F.lag(value, offset).over(self.window)

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        """Add columns, which may use `lag` and `frame`."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def with_position(
        self,
        name: str,
        length: str | None = None,
        largest: Mapping[str, Column] | None = None,
    ) -> Series:
        """Add each row's zero-based position, and optionally the series length and series maxima of `largest`."""
        one = F.lit(1).cast("long")
        maxima = {key: _max_aggregate(value) for key, value in (largest or {}).items()}
        return self._with_aggregates(
            {name: _sum_aggregate(one)},
            maxima | ({length: _sum_aggregate(one)} if length else {}),
        )

    def with_sums(
        self, preceding: Mapping[str, Column], whole: Mapping[str, Column] | None = None
    ) -> Series:
        """Add sums over all `preceding` rows of the series, and over the `whole` series. Empty sums are 0."""
        return self._with_aggregates(
            {name: _sum_aggregate(value) for name, value in preceding.items()},
            {name: _sum_aggregate(value) for name, value in (whole or {}).items()},
        )

    def with_earlier_max(self, name: str, value: Column) -> Series:
        """Add the maximum non-null `value` over all preceding rows of the series."""
        return self._with_aggregates({name: _max_aggregate(value)}, {})

    def with_earlier_moments(self, prefix: str, value_col: str) -> Series:
        """Add the `Moments` of `value_col` over all preceding rows of the series."""
        summaries_df = self.summarize(*Moments.of(value_col).aliased("_part"))
        carried_df = with_cumulative_moments(
            summaries_df,
            Moments.named("_part"),
            self.chunks,
            "_carried",
            inclusive=False,
        )
        local_moments = Moments.of(
            F.when(F.col(IS_OWNED_COL), F.col(value_col)), over=_earlier(self.window)
        )
        df = self.rows.select("*", *local_moments.aliased("_local"))
        df = self.carry(df, carried_df.drop(*Moments.names("_part")))
        merged_moments = Moments.named("_carried").merge(Moments.named("_local"))
        return replace(
            self, rows=df.select(*self.rows.columns, *merged_moments.aliased(prefix))
        )

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with the added columns, dropping overlap rows and chunk metadata."""
        return self.rows.where(F.col(IS_OWNED_COL)).drop(CHUNK_COL, IS_OWNED_COL)

    @property
    def chunks(self) -> WindowSpec:
        """Ordered window over the chunks of one series, for use on the result of `summarize`."""
        return Window.partitionBy(*self.keys).orderBy(CHUNK_COL)

    def summarize(self, *aggregates: Column) -> DataFrame:
        """Compute `aggregates` per chunk for the series that were split: at most two rows per split point."""
        chunked_df = self.rows.where(F.col(CHUNK_COL).isNotNull() & F.col(IS_OWNED_COL))
        return chunked_df.groupBy(*self.keys, CHUNK_COL).agg(*aggregates)

    def carry(self, df: DataFrame, summaries_df: DataFrame) -> DataFrame:
        """Broadcast join the per-chunk summaries onto `df`. Series that were not split get nulls."""
        return null_safe_join(
            df, F.broadcast(summaries_df), [*self.keys, CHUNK_COL], "left"
        )

    def _with_aggregates(
        self, preceding: Mapping[str, _Aggregate], whole: Mapping[str, _Aggregate]
    ) -> Series:
        aggs = {**preceding, **whole}
        frames = {
            name: _unbounded_window if name in whole else _earlier for name in aggs
        }
        summaries_df = self.summarize(
            *(agg.function(agg.value).alias(name) for name, agg in aggs.items())
        )
        carried_df = summaries_df.select(
            *self.keys,
            CHUNK_COL,
            *(
                aggs[name]
                .function(name)
                .over(frames[name](self.chunks))
                .alias(f"_carried_{name}")
                for name in aggs
            ),
        )
        local_cols = {
            name: agg.function(F.when(F.col(IS_OWNED_COL), agg.value)).over(
                frames[name](self.window)
            )
            for name, agg in aggs.items()
        }
        # A carried whole-series aggregate already includes the row's own chunk.
        final_cols = {
            name: (F.coalesce if name in whole else agg.combine)(
                F.col(f"_carried_{name}"), F.col(name)
            )
            for name, agg in aggs.items()
        }
        df = self.carry(self.rows.withColumns(local_cols), carried_df).withColumns(
            final_cols
        )
        return replace(self, rows=df.drop(*(f"_carried_{name}" for name in aggs)))

    def _check_reach(self, *offsets: int) -> None:
        if not all(0 <= offset <= self.lookback for offset in offsets):
            raise ValueError(f"This series can look back 0 to {self.lookback} rows.")


class _Aggregate(NamedTuple):
    """An aggregate `function` of `value`, with a `combine` function that merges two partial results."""

    value: Column
    function: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def _sum_aggregate(value: Column) -> _Aggregate:
    return _Aggregate(value, F.sum, _add)


def _max_aggregate(value: Column) -> _Aggregate:
    return _Aggregate(value, F.max, F.greatest)


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add(first: Column, second: Column) -> Column:
    return F.coalesce(first, F.lit(0)) + F.coalesce(second, F.lit(0))
