"""Tests for charts and moving averages on six hand-computed bars, and for EMAs against the recursive formula."""

from datetime import datetime

import pytest

from ledgersift.bars import charts
from ledgersift.bars.cleaning import get_price_series
from ledgersift.bars.indicators import compute_moving_averages
from ledgersift.bars.resampling import fill_gaps
from ledgersift.plans.inputs_sql import CLOSES
from ledgersift.plans.prices import exponential_moving_average
from ledgersift.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import frame

BARS = [
    (datetime(2024, 1, 4, 23, 0), 100.0, 103.0, 99.0, 102.0, 10),
    (datetime(2024, 1, 4, 23, 30), 102.0, 106.0, 101.0, 105.0, 20),
    (datetime(2024, 1, 5, 0, 30), 105.0, 106.0, 98.0, 99.0, 40),
    (datetime(2024, 1, 8, 0, 0), 99.0, 100.0, 95.0, 99.0, 0),
    (datetime(2024, 1, 8, 0, 30), 99.0, 115.0, 99.0, 111.0, 50),
    (datetime(2024, 1, 8, 1, 0), 111.0, 112.0, 107.0, 108.0, 25),
]


@pytest.fixture
def bars(spark):
    return frame(
        [(10 * i, "X", *bar) for i, bar in enumerate(BARS)][::-1], SCHEMAS["price_bars"]
    )


@pytest.fixture
def marks(spark):
    bar_with_wrong_volume = (*BARS[4][:5], 51)
    return frame(
        [
            ("X", BARS[4], ["Spike", None, "Gap"]),
            ("X", bar_with_wrong_volume, ["Lost"]),
        ],
        SCHEMAS["bar_marks"],
    )


def test_moving_average_uses_row_based_window_and_ignores_gaps(bars):
    averages = [102.0, 103.5, 102.0, 101.0, 103.0, 106.0]
    assert_same_rows(
        compute_moving_averages(bars).select("bar_id", "moving_avg"),
        zip(range(0, 60, 10), averages),
    )


def test_chart_has_candles_levels_and_highlights(bars, marks):
    chart = charts.build_chart(bars, marks)
    assert_same_rows(
        chart.candles.select(
            "bar_index", "close_y", "volume_share", "direction", "axis_label", "marked"
        ),
        [
            (0, 0.65, 0.2, "up", "2024-01-04T23:00", False),
            (1, 0.5, 0.4, "up", None, False),
            (2, 0.8, 0.8, "down", None, False),
            (3, 0.8, 0.0, "down", None, False),
            (4, 0.2, 1.0, "up", None, True),
            (5, 0.35, 0.5, "down", "2024-01-08T01:00", False),
        ],
    )
    levels = enumerate(["115.000", "111.000", "107.000", "103.000", "99.000", "95.000"])
    assert_same_rows(chart.levels.select("level_no", "label"), levels)
    assert_same_rows(chart.highlights, [("X", 4, 40, 0.0, 0.8, "Spike,Gap")])


def test_grid_labels_use_decimal_half_up_rounding(spark):
    ranges_df = frame(
        [("X", -1e-14, 1.0005)], "symbol string, min_price double, max_price double"
    )
    assert_same_rows(
        charts.compute_grid_levels(ranges_df, steps=1).select("label"),
        [("1.001",), ("0.000",)],
    )


def test_downsampling_preserves_extremes_and_marks(bars, marks):
    assert_same_rows(
        charts.downsample_bars(bars, marks, candles=2),
        [
            ("X", 0, BARS[0][0], 100.0, 106.0, 98.0, 99.0, 70, 3, 0),
            ("X", 1, BARS[3][0], 99.0, 115.0, 95.0, 108.0, 75, 3, 1),
        ],
    )


def test_forward_fills_short_gaps_but_not_weekends(bars):
    assert_same_rows(
        fill_gaps(get_price_series(bars)).drop("symbol"),
        [
            (BARS[0][0], 102.0, False, 102.0),
            (BARS[1][0], 105.0, False, 103.5),
            (datetime(2024, 1, 5), 105.0, True, 104.0),
            (BARS[2][0], 99.0, False, 103.0),
            (BARS[3][0], 99.0, False, 99.0),
            (BARS[4][0], 111.0, False, 105.0),
            (BARS[5][0], 108.0, False, 106.0),
        ],
    )


@pytest.mark.parametrize("name", ["medium_warehouse", "odd_warehouse"])
def test_ema_matches_recursive_formula(spark, request, name):
    warehouse = request.getfixturevalue(name)
    _, closes = run_sql(
        warehouse,
        f"SELECT symbol, bar_time, close_price FROM {CLOSES} ORDER BY bar_time",
    )
    expected, emas_by_symbol = [], {}
    for symbol, time, close in closes:
        fast_ema, slow_ema = emas_by_symbol.get(symbol, (close, close))
        emas_by_symbol[symbol] = (
            close / 2 + fast_ema / 2,
            close * 2 / 49 + slow_ema * 47 / 49,
        )
        expected.append((symbol, time, close, *emas_by_symbol[symbol]))
    assert_same_rows(exponential_moving_average(spark, warehouse), expected)
