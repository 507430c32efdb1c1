"""Optimizer barrier that prevents expensive columns from being recomputed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but prevent downstream filters from re-evaluating the expressions.

    Predicate pushdown inlines a column's whole expression into every filter that references it. That
    parses text twice, and can make the generated code too long for the JVM to compile. The optimizer
    does not inline through a generator, so the columns pass through one that yields a single row.
    Filters on other columns are still pushed down to the scan.
    """
    values = F.struct(
        *(value.alias(f"_once_{name}") for name, value in columns.items())
    )
    generated_df = df.select("*", F.inline(F.array(values)))
    names = dict.fromkeys([*df.columns, *columns])
    return generated_df.select(
        *(
            F.col(f"_once_{name}").alias(name) if name in columns else name
            for name in names
        )
    )
