"""Temporary configuration overrides for the shared SparkSession."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Disable automatic broadcast joins so that small tables get the same query plans as large ones.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` within the block and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
