"""Filter, deduplicate and sanitize a raw bar feed for downstream modules."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.parsing import finite_or_null, is_finite
from ledgersift.operators.versions import latest_per_key
from ledgersift.sources.tables import BAR_FIELDS, PRICE_FIELDS

SYMBOL_KEY = ("symbol",)
BAR_KEY = ("symbol", "bar_time")


def is_complete() -> Column:
    """Return whether a bar has a timestamp, a volume and four finite prices. Never null."""
    not_null_checks = [F.col(name).isNotNull() for name in BAR_FIELDS]
    return reduce(
        and_, [*not_null_checks, *(is_finite(F.col(name)) for name in PRICE_FIELDS)]
    )


def filter_complete_bars(bars: DataFrame) -> DataFrame:
    """Return the complete bars, including duplicates."""
    return bars.where(is_complete())


def get_latest_revisions(bars: DataFrame) -> DataFrame:
    """Return the most recently received bar per symbol and timestamp, dropping null timestamps."""
    return latest_per_key(
        bars.where(F.col("bar_time").isNotNull()), BAR_KEY, ["bar_id"]
    )


def get_price_series(bars: DataFrame, price_col: str = "close_price") -> DataFrame:
    """Return the most recently received finite, positive `price_col` value per symbol and timestamp."""
    valid_prices = bars.select(*BAR_KEY, "bar_id", price_col).where(
        is_finite(F.col(price_col)) & (F.col(price_col) > 0)
    )
    return get_latest_revisions(valid_prices).drop("bar_id")


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null, keeping all rows."""
    return bars.withColumns(
        {name: finite_or_null(F.col(name)) for name in PRICE_FIELDS}
    )
