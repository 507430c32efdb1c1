"""Physical plan tests for the main queries, including column pruning and shuffle counts."""

import re

import pytest
from pyspark.sql import functions as F

from ledgersift.plans import prices, prices_sql, scoring, scoring_sql, screening
from ledgersift.plans.inputs import transactions
from ledgersift.plans.review import daily_review_queue
from tests.comparing import assert_matches_sql
from tests.settings import NO_BROADCASTS, changed_settings


@pytest.fixture
def final_plan(spark, capsys):
    """Provide a function that runs a query without auto-broadcast, as on large tables, and returns its final plan."""

    def get_final_plan(query, warehouse):
        with changed_settings(
            spark, {**NO_BROADCASTS, "spark.sql.maxMetadataStringLength": "1000"}
        ):
            df = query(spark, warehouse)
            df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_scoring_reads_three_columns_and_shuffles_rows_once(final_plan, odd_warehouse):
    plan = final_plan(scoring.score_transactions, odd_warehouse)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "account_id:string,amount:string",
        "row_id:bigint,account_id:string,amount:string",
    ]
    assert "partial_count" in plan and "ReusedExchange" in plan
    assert not re.search("Window|Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_moving_average_shuffles_once_by_symbol_and_chunk(final_plan, odd_warehouse):
    [exchange] = re.findall(
        r"Exchange .*", final_plan(prices.moving_average, odd_warehouse)
    )
    assert re.match(r"Exchange hashpartitioning\(symbol#\d+, _chunk#", exchange)


def test_sigma_clipping_uses_no_python_udfs(final_plan, small_warehouse):
    assert not re.search(
        "Python|Pandas|Arrow",
        final_plan(screening.sigma_clipped_profiles, small_warehouse),
    )


@pytest.mark.parametrize("query", [prices.moving_average_preview, daily_review_queue])
def test_top_n_limit_is_applied_before_shuffle(final_plan, small_warehouse, query):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial", final_plan(query, small_warehouse)
    )


def test_filter_on_cleaned_rows_is_pushed_down_and_amounts_are_parsed_once(
    final_plan, small_warehouse
):
    def query_single_account(spark, warehouse):
        return transactions(spark, warehouse).where(
            (F.col("account_id") == "A") & (F.col("amount") > 5)
        )

    plan = final_plan(query_single_account, small_warehouse)
    assert "EqualTo(account_id,A)" in plan
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "query, statement",
    [
        (scoring.anomaly_nested, scoring_sql.ANOMALY_NESTED),
        (prices.amounts_at_market_rate, prices_sql.AMOUNTS_AT_MARKET_RATE),
        (prices.fill_bar_gaps, prices_sql.FILL_BAR_GAPS),
    ],
    ids=["detection", "as_of", "gaps"],
)
def test_results_do_not_depend_on_session_settings(
    spark, odd_warehouse, query, statement
):
    settings = {
        **NO_BROADCASTS,
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
    }
    with changed_settings(spark, settings):
        assert_matches_sql(query(spark, odd_warehouse), odd_warehouse, statement)
