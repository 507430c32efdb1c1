"""Convert transaction amounts at market rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.bars.cleaning import get_price_series
from ledgersift.operators.asof import join_as_of


def convert_at_market_rate(
    transactions: DataFrame, bars: DataFrame, symbol: str
) -> DataFrame:
    """Add `rate_time`, `rate` and `converted_amount` using an as-of join to the bars of `symbol`.

    The rate is the open of the most recently opened bar. It is the only price known at the start
    of a bar, so using it avoids look-ahead bias.
    """
    opens = get_price_series(bars.where(F.col("symbol") == symbol), "open_price")
    rates = opens.select(
        F.col("bar_time").alias("rate_time"), F.col("open_price").alias("rate")
    )
    joined = join_as_of(transactions, rates, "txn_time", "rate_time")
    return joined.withColumn("converted_amount", F.col("amount") * F.col("rate"))
