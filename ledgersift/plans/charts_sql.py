"""DuckDB reference SQL for the chart queries."""

from ledgersift.plans.inputs_sql import BAR_COLUMNS, COMPLETE_BARS
from ledgersift.plans.prices_sql import DETECT_BAR_ANOMALIES

BAR_EXTENT = f"""
    SELECT symbol, count(*) AS bars,
        min(least(low_price, open_price, close_price)) AS min_price,
        max(greatest(high_price, open_price, close_price)) AS max_price,
        max(volume) AS max_volume
    FROM {COMPLETE_BARS} GROUP BY symbol"""

_BARS_WITH_COORDINATES = f"""(
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_id) - 1 AS bar_index,
        nullif(max_price - min_price, 0) AS price_range,
        coalesce((max_price - open_price) / price_range, 0) AS open_y,
        coalesce((max_price - high_price) / price_range, 0) AS high_y,
        coalesce((max_price - low_price) / price_range, 0) AS low_y,
        coalesce((max_price - close_price) / price_range, 0) AS close_y,
        coalesce((high_price - low_price) / price_range, 0) AS span_y,
        coalesce(volume / nullif(max_volume, 0), 0) AS volume_share
    FROM {COMPLETE_BARS} JOIN ({BAR_EXTENT}) USING (symbol))"""


def _build_matched_marks_sql(marks_relation: str) -> str:
    return f"""(
        SELECT bar_id, anomaly_types
        FROM (SELECT symbol, {BAR_COLUMNS}, min(bar_id) AS bar_id FROM {COMPLETE_BARS} GROUP BY ALL)
        JOIN (SELECT symbol, bar.*, anomaly_types FROM {marks_relation}) USING (symbol, {BAR_COLUMNS}))"""


def _build_highlights_sql(marks_relation: str) -> str:
    return f"""
        SELECT symbol, bar_index, bar_id, high_y, span_y,
            coalesce(array_to_string(anomaly_types, ','), '') AS caption
        FROM {_BARS_WITH_COORDINATES} JOIN {_build_matched_marks_sql(marks_relation)} USING (bar_id)"""


_MATCHED_MARKS = _build_matched_marks_sql("bar_marks")

CANDLESTICK_CHART = f"""
    SELECT symbol, bar_index, bar_id, open_y, high_y, low_y, close_y, volume_share,
        if(close_price > open_price, 'up', 'down') AS direction,
        CASE WHEN bar_index % 5 = 0 THEN strftime(bar_time, '%Y-%m-%dT%H:%M') END AS axis_label,
        bar_id IN (SELECT bar_id FROM {_MATCHED_MARKS}) AS marked
    FROM {_BARS_WITH_COORDINATES}"""

OVERLAY_ANOMALIES = _build_highlights_sql("bar_marks")

OVERLAY_DETECTED_BARS = _build_highlights_sql(
    f"(SELECT symbol, data AS bar, anomaly_types FROM ({DETECT_BAR_ANOMALIES}))"
)

CHART_OVERVIEW = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time, bar_id) - 1 AS place,
            count(*) OVER (PARTITION BY symbol) AS size
        FROM {COMPLETE_BARS}
        LEFT JOIN (SELECT bar_id, count(*) AS marks FROM {_MATCHED_MARKS} GROUP BY bar_id) USING (bar_id))
    SELECT symbol, (place * least(size, 46) // size)::INTEGER AS candle_no, min(bar_time) AS started_at,
        arg_min(open_price, place) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
        arg_max(close_price, place) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS bars,
        coalesce(sum(marks), 0)::BIGINT AS marks
    FROM numbered GROUP BY 1, 2"""

PRICE_LEVELS = f"""
    SELECT symbol, level_no, max_price - (level_no * (max_price - min_price) / 5) AS price,
        round(price::VARCHAR::DECIMAL(38, 20), 3)::VARCHAR AS label
    FROM (SELECT *, unnest(range(6))::INTEGER AS level_no FROM ({BAR_EXTENT}))"""

CANDLE_SHAPE = f"""
    SELECT bar_id, symbol, bar_time, if(close_price > open_price, 'up', 'down') AS direction,
        least(open_price, close_price) AS body_low, greatest(open_price, close_price) AS body_high,
        high_price - low_price AS wick_span
    FROM {COMPLETE_BARS}"""

BAR_INDEX = f"SELECT symbol, bar_id, bar_index FROM {_BARS_WITH_COORDINATES}"

EVERY_NTH_BAR = f"""
    SELECT symbol, bar_index, axis_label AS label FROM ({CANDLESTICK_CHART}) WHERE axis_label IS NOT NULL"""

SCALE_PRICES = f"SELECT symbol, bar_id, open_y, high_y, low_y, close_y FROM {_BARS_WITH_COORDINATES}"

SCALE_VOLUME = f"SELECT symbol, bar_id, volume_share FROM {_BARS_WITH_COORDINATES}"
