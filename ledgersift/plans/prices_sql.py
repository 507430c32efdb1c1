"""DuckDB reference SQL for the price queries."""

from ledgersift.plans.inputs_sql import (
    BAR_COLUMNS,
    CLOSES,
    FINITE_BARS,
    DEDUPLICATED_BARS,
    TIMESTAMPED_TRANSACTIONS,
    Z_THRESHOLD,
    latest_per_key,
)

MOVING_AVERAGE = f"""
    SELECT *, avg(close_price) OVER (
        PARTITION BY symbol ORDER BY bar_time NULLS FIRST, bar_id ROWS 2 PRECEDING) AS moving_avg
    FROM {FINITE_BARS}"""

MOVING_AVERAGE_PREVIEW = f"""
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY bar_time NULLS FIRST, bar_id)::INTEGER AS row_no,
        bar_id, bar_time, close_price, moving_avg
    FROM ({MOVING_AVERAGE}) QUALIFY row_no <= 20"""

PREVIEW = f"""
    SELECT symbol, bar_id, bar_time, close_price, moving_avg
    FROM ({MOVING_AVERAGE}) ORDER BY bar_time NULLS FIRST, bar_id LIMIT 20"""

MOVING_AVERAGE_CROSSOVERS = f"""
    WITH averaged AS (
        SELECT symbol, bar_time,
            avg(close_price) OVER (series ROWS 2 PRECEDING) AS fast_avg,
            avg(close_price) OVER (series ROWS 23 PRECEDING) AS slow_avg
        FROM {CLOSES} WINDOW series AS (PARTITION BY symbol ORDER BY bar_time)
        QUALIFY row_number() OVER series >= 24)
    SELECT symbol, bar_time, if(fast_avg > slow_avg, 'above', 'below') AS side, fast_avg, slow_avg
    FROM averaged WHERE abs(fast_avg - slow_avg) > 1e-9 * slow_avg
    QUALIFY side <> lag(side) OVER (PARTITION BY symbol ORDER BY bar_time)"""

BACKTEST_AVERAGE_STRATEGY = f"""
    WITH signalled AS (
        SELECT symbol, bar_time, close_price, ln(close_price / lag(close_price) OVER series) AS move,
            avg(close_price) OVER (series ROWS 23 PRECEDING) AS slow_avg,
            avg(close_price) OVER (series ROWS 2 PRECEDING) - slow_avg AS gap,
            if(row_number() OVER series >= 24 AND abs(gap) > 1e-9 * slow_avg, sign(gap), NULL) AS signal
        FROM {CLOSES} WINDOW series AS (PARTITION BY symbol ORDER BY bar_time)
    ), traded AS (
        SELECT *, coalesce(lag(signal IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_time), 0) AS held,
            coalesce(held * move, 0) AS gain
        FROM signalled
    ), summed AS (
        SELECT *, sum(gain) OVER (PARTITION BY symbol ORDER BY bar_time) AS earned FROM traded
    )
    SELECT symbol, count(*) AS bars, count(*) FILTER (signal <> held) AS trades, sum(gain) AS strategy_return,
        ln(arg_max(close_price, bar_time) / arg_min(close_price, bar_time)) AS hold_return,
        max(peak - earned) AS max_drawdown
    FROM (SELECT *, max(earned) OVER (PARTITION BY symbol ORDER BY bar_time) AS peak FROM summed) GROUP BY symbol"""

ROLLING_BAND_BREAKS = f"""
    SELECT symbol, bar_time, close_price,
        avg(close_price) OVER band AS moving_avg, stddev_samp(close_price) OVER band AS moving_deviation,
        (close_price - moving_avg) / moving_deviation AS zscore
    FROM {CLOSES}
    WINDOW band AS (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER band = 20 AND min(close_price) OVER band < max(close_price) OVER band
        AND abs(zscore) > {Z_THRESHOLD}"""

DETECT_BAR_ANOMALIES = f"""
    WITH measures AS (
        SELECT bar_id, symbol, struct_pack({BAR_COLUMNS}) AS data,
            unnest(['Price Move', 'Price Range', 'Volume']) AS label,
            unnest(['Price move %.5f', 'Price range %.5f', 'Volume %.0f']) AS opening,
            unnest([close_price - open_price, high_price - low_price, volume]) AS value
        FROM {DEDUPLICATED_BARS}
    ), fired AS (
        SELECT *, (value - avg(value) OVER measure) / stddev_samp(value) OVER measure AS score
        FROM measures WINDOW measure AS (PARTITION BY symbol, label)
        QUALIFY stddev_samp(value) OVER measure >= 1e-9 AND abs(score) > {Z_THRESHOLD}
    )
    SELECT bar_id, symbol, data, list(label ORDER BY label) AS anomaly_types,
        string_agg(printf(opening || ' (z-score: %.2f) is unusual.', value, score), '; ' ORDER BY label) AS reason
    FROM fired GROUP BY ALL"""

RESAMPLE_BARS = f"""
    SELECT symbol, timeframe, period_start,
        arg_min(open_price, bar_time) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
        arg_max(close_price, bar_time) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS bars
    FROM (
        SELECT *, unnest(['4h', 'day', 'week']) AS timeframe,
            unnest([time_bucket(INTERVAL 4 HOUR, bar_time), date_trunc('day', bar_time), date_trunc('week', bar_time)])
                AS period_start
        FROM {DEDUPLICATED_BARS})
    GROUP BY 1, 2, 3"""

FILL_BAR_GAPS = f"""
    WITH traded AS (
        SELECT symbol, time_bucket(INTERVAL 30 MINUTE, bar_time) AS slot,
            arg_max(close_price, bar_time) AS close_price
        FROM {CLOSES} GROUP BY 1, 2
    ), reach AS (
        SELECT *, lead(slot) OVER (PARTITION BY symbol ORDER BY slot) AS following FROM traded
    ), grid AS (
        SELECT *, unnest(range(
            slot, if(following <= slot + INTERVAL 24 HOUR, following, slot + INTERVAL 30 MINUTE), INTERVAL 30 MINUTE
        )) AS slot_start
        FROM reach
    )
    SELECT symbol, slot_start, close_price, slot_start > slot AS is_filled,
        avg(close_price) OVER (PARTITION BY symbol ORDER BY slot_start RANGE INTERVAL 60 MINUTE PRECEDING)
            AS moving_avg
    FROM grid"""

AMOUNT_CANDLES = f"""
    SELECT *, avg(close_amount) OVER (PARTITION BY transaction_type ORDER BY bar_time ROWS 2 PRECEDING) AS moving_avg
    FROM (
        SELECT transaction_type, time_bucket(INTERVAL 30 MINUTE, txn_time) AS bar_time,
            first(amount ORDER BY txn_time, row_id) AS open_amount, max(amount) AS high_amount,
            min(amount) AS low_amount, last(amount ORDER BY txn_time, row_id) AS close_amount, count(*) AS volume
        FROM {TIMESTAMPED_TRANSACTIONS} GROUP BY 1, 2)"""

_RATES = latest_per_key(
    "price_bars WHERE symbol = 'FX000000' AND bar_time IS NOT NULL AND isfinite(open_price) AND open_price > 0",
    "bar_time",
    "bar_id DESC",
)

AMOUNTS_AT_MARKET_RATE = f"""
    SELECT row_id, txn_time, amount, bar_time AS rate_time, open_price AS rate,
        amount * open_price AS converted_amount
    FROM {TIMESTAMPED_TRANSACTIONS} ASOF LEFT JOIN {_RATES} ON txn_time >= bar_time"""
