"""Loads bar files with a schema in which every field is required."""

import sys

from pyspark.sql import DataFrame, SparkSession

from ledgersift.sources.bar_files import LINE_ORDER, read_typed


def load_complete_bars(
    spark: SparkSession, source: str, rejected_folder: str
) -> DataFrame:
    """Return the complete bars at `source`. Write rejected lines to a new Parquet folder and report their count."""
    load_result = read_typed(spark, source)
    load_result.rejected.write.parquet(rejected_folder)
    if (
        rejected_count := spark.read.schema(load_result.rejected.schema)
        .parquet(rejected_folder)
        .count()
    ):
        print(
            f"Rejected bar lines: {rejected_count}, kept in {rejected_folder}",
            file=sys.stderr,
        )
    return load_result.bars.drop(*LINE_ORDER)
