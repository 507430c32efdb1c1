"""Shared fixtures for the corpus operator tests."""

import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter


@pytest.fixture
def assert_native(monkeypatch):
    """Return a check that a DataFrame and its intermediate tables use no Python UDFs, Cartesian or nested loop joins."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def get_physical_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def assert_native_plans(df):
        assert plans
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop",
            "".join([*plans, get_physical_plan(df)]),
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return assert_native_plans
