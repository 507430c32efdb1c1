"""Exact distributed medians, computed without collecting a group's values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.joins import join_groups
from ledgersift.operators.series import Series
from ledgersift.workspace import materialize


def with_median(
    df: DataFrame, keys: Sequence[str], value: Column, row_id_col: str, output_col: str
) -> DataFrame:
    """Add the per-group median of the non-null `value`: the mean of the middle one or two values.

    `row_id_col` breaks ties, so even a long run of equal values can be split across chunks.
    """
    values_df = df.select(*keys, row_id_col, value.alias("_value"))
    ranked_df = (
        Series.of(values_df, keys, ["_value", row_id_col])
        .with_position("_position", length="_rows")
        .to_frame()
    )
    middle_df = ranked_df.where(F.abs(2 * F.col("_position") + 1 - F.col("_rows")) <= 1)
    medians_df = middle_df.groupBy(*keys).agg(
        F.max("_rows").alias("_rows"), F.avg("_value").alias(output_col)
    )
    return join_groups(df, materialize(medians_df), keys, "_rows").drop("_rows")
