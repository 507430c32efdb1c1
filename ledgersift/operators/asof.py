"""As-of join: matches each row to the latest quote at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.joins import join_groups
from ledgersift.operators.series import Series
from ledgersift.workspace import materialize


def join_as_of(
    df: DataFrame,
    quotes_df: DataFrame,
    time_col: str,
    quote_time_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Left join each row to the latest quote for its key at or before its timestamp, with no staleness limit.

    `quotes_df` must have one row per key and non-null `quote_time_col`. Only the distinct timestamps of
    `df` are sorted with the quotes; the matches are then equi-joined back to the rows.
    """
    quote_cols = [
        quote_time_col,
        *(name for name in quotes_df.columns if name not in (*keys, quote_time_col)),
    ]
    events_df = df.select(*keys, time_col).unionByName(
        quotes_df.withColumn(time_col, F.col(quote_time_col)), allowMissingColumns=True
    )
    timeline_df = materialize(
        events_df.groupBy(*keys, time_col).agg(
            F.count_if(F.isnull(quote_time_col)).alias("_rows"),
            *(F.max(name).alias(name) for name in quote_cols)
        )
    )
    exact_quote = F.when(F.isnotnull(quote_time_col), F.struct(*quote_cols))
    filled_df = (
        Series.of(timeline_df, keys, [time_col])
        .with_earlier_max("_earlier", exact_quote)
        .to_frame()
    )
    latest_quote = F.coalesce(exact_quote, "_earlier")
    matches_df = filled_df.where(F.col("_rows") > 0).select(
        *keys,
        time_col,
        "_rows",
        *(latest_quote[name].alias(name) for name in quote_cols)
    )
    return join_groups(df, materialize(matches_df), [*keys, time_col], "_rows").drop(
        "_rows"
    )
