"""Helpers for order-insensitive row comparison with floating-point tolerance."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgersift.sources.tables import SCHEMAS

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "list": "array",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of a DataFrame as plain tuples."""
    return [_lists_to_tuples(row) for row in df.toArrow().to_pylist()]


def run_sql(warehouse: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query against a warehouse and return its `(column, Spark type)` pairs and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(warehouse, f"{name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        result = connection.execute(query)
        return [
            (name, _SPARK_TYPES.get(dtype.id, dtype.id))
            for name, dtype, *_ in result.description
        ], result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            (
                collect_rows(data)
                if isinstance(data, DataFrame)
                else map(_lists_to_tuples, data)
            ),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row
        ), f"{row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, warehouse: str, query: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    expected_dtypes, expected_rows = run_sql(warehouse, query)
    actual_dtypes = [(name, dtype.partition("<")[0]) for name, dtype in df.dtypes]
    assert actual_dtypes == expected_dtypes, f"{actual_dtypes} != {expected_dtypes}"
    assert_same_rows(df, expected_rows)


def roc_area(scores_and_labels: list[tuple[float, bool]]) -> float:
    """Return the ROC AUC: the probability that a positive outscores a negative, with ties counting half."""
    negatives = sorted(score for score, label in scores_and_labels if not label)
    positives = [score for score, label in scores_and_labels if label]
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def _lists_to_tuples(value):
    if isinstance(value, dict):
        return _lists_to_tuples(list(value.values()))
    return (
        tuple(map(_lists_to_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _flatten(value) -> list:
    return (
        [leaf for element in value for leaf in _flatten(element)]
        if isinstance(value, tuple)
        else [value]
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so floating-point error cannot change which rows are paired."""
    leaves = _flatten(row)
    finite_floats = [
        leaf for leaf in leaves if isinstance(leaf, float) and math.isfinite(leaf)
    ]
    exact_values = [
        "" if isinstance(leaf, float) and math.isfinite(leaf) else repr(leaf)
        for leaf in leaves
    ]
    return exact_values, [float(f"{number:.9g}") for number in finite_floats]


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other
