"""Check each query's results against its DuckDB reference SQL, where one exists."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgersift.plans.catalog import all_queries
from tests.comparing import assert_matches_sql


def _load_statements() -> dict[str, str]:
    statements = {}
    for name, query in all_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module_name):
            statements[name] = getattr(
                importlib.import_module(sql_module_name), name.upper(), None
            )
    return {name: statement for name, statement in statements.items() if statement}


STATEMENTS = _load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(
    spark, name, medium_warehouse, odd_warehouse, empty_warehouse
):
    def check_warehouse(warehouse: str) -> None:
        assert_matches_sql(
            all_queries()[name](spark, warehouse), warehouse, STATEMENTS[name]
        )

    # Small jobs spend most of their time waiting, so check the three warehouses concurrently.
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                check_warehouse, [medium_warehouse, odd_warehouse, empty_warehouse]
            )
        )


@pytest.mark.parametrize("name", sorted(all_queries().keys() - STATEMENTS.keys()))
def test_query_without_reference_sql_handles_empty_tables(spark, name, empty_warehouse):
    assert all_queries()[name](spark, empty_warehouse).collect() == []
