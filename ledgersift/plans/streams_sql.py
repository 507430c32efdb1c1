"""DuckDB reference SQL for the final output of the streaming queries, computed over the full input."""

from ledgersift.plans.inputs_sql import (
    ANOMALIES,
    CSV_LINES,
    FIELDS,
    FINITE_BARS,
    DEDUPLICATED_BARS,
    TIMESTAMPED_TRANSACTIONS,
    TRANSACTIONS,
    format_double,
    with_anomaly_flags,
    with_valid_amounts,
    zscore,
)

STREAM_HIGH_AMOUNT_ALERTS = f"""
    SELECT {FIELDS}, ['High Amount'] AS anomaly_types,
        'Transaction amount ' || {format_double("amount")} || ' exceeds threshold.' AS reason
    FROM {with_valid_amounts(CSV_LINES)} WHERE amount > 50000"""

STREAM_DEDUPE_TRANSACTIONS = f"""
    SELECT row_id, {FIELDS} FROM {TRANSACTIONS}
    QUALIFY transaction_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY transaction_id)"""

_SCORED_BY_FIXED_BASELINE = f"""(
    SELECT later.*, CASE WHEN varies THEN abs(amount - mean) / deviation WHEN NOT varies THEN 0 END AS zscore
    FROM (FROM {TRANSACTIONS} WHERE load_date >= DATE '2024-04-01') later
    LEFT JOIN (
        SELECT account_id, avg(amount) AS mean, stddev_samp(amount) AS deviation,
            min(amount) < max(amount) AS varies
        FROM {TRANSACTIONS} WHERE load_date < DATE '2024-04-01' GROUP BY account_id
    ) history ON history.account_id IS NOT DISTINCT FROM later.account_id)"""

STREAM_SCORE_AGAINST_BASELINE = f"""
    SELECT row_id, account_id, amount, zscore, anomaly_types FROM {with_anomaly_flags(_SCORED_BY_FIXED_BASELINE)} WHERE is_anomaly"""

_SCORED_BY_RUNNING_BASELINE = f"""(
    SELECT *, count(*) OVER earlier AS baseline_count,
        CASE WHEN count(*) OVER earlier >= 10 THEN abs({zscore("earlier")}) END AS zscore
    FROM {TRANSACTIONS}
    WINDOW earlier AS (PARTITION BY account_id ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

STREAM_RUNNING_ZSCORE = f"""
    SELECT row_id, account_id, amount, baseline_count, zscore, anomaly_types
    FROM {with_anomaly_flags(_SCORED_BY_RUNNING_BASELINE)} WHERE is_anomaly"""

STREAM_ACCOUNT_PROFILES = f"""
    SELECT account_id, count(*) AS txn_count, avg(amount) AS mean_amount, stddev_samp(amount) AS sample_deviation,
        max(amount) AS max_amount, max(load_date) AS last_load_date
    FROM {TRANSACTIONS} GROUP BY account_id"""

STREAM_ANOMALY_TABLE = (
    f"SELECT row_id, account_id, amount, zscore, anomaly_types FROM {ANOMALIES}"
)

STREAM_HOURLY_TOTALS = f"""
    SELECT date_trunc('hour', txn_time) AS hour_start, transaction_type, count(*) AS txn_count,
        sum(amount) AS total_amount, count(*) FILTER (amount > 50000) AS high_amounts
    FROM {TIMESTAMPED_TRANSACTIONS} WHERE load_date - txn_time::DATE BETWEEN 0 AND 3 GROUP BY 1, 2"""

STREAM_MOVING_AVERAGE = f"""
    SELECT symbol, bar_time, bar_id, close_price,
        avg(close_price) OVER (PARTITION BY symbol ORDER BY bar_id ROWS 2 PRECEDING) AS moving_avg
    FROM (
        FROM {FINITE_BARS} WHERE bar_time IS NOT NULL
        QUALIFY coalesce(bar_time > max(bar_time) OVER (
            PARTITION BY symbol ORDER BY bar_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))"""

STREAM_DAILY_CANDLES = f"""
    SELECT *, if(close_price > open_price, 'up', 'down') AS direction
    FROM (
        SELECT symbol, bar_time::DATE AS bar_date, arg_min(open_price, bar_time) AS open_price,
            max(high_price) AS high_price, min(low_price) AS low_price,
            arg_max(close_price, bar_time) AS close_price, sum(volume)::BIGINT AS volume
        FROM {DEDUPLICATED_BARS} GROUP BY 1, 2)"""

STREAM_ALERT_VERDICTS = f"""
    SELECT row_id, load_date, alert.transaction_id, account_id, amount,
        CASE is_fraud WHEN true THEN 'fraud' WHEN false THEN 'cleared' ELSE 'overdue' END AS outcome, reviewed_at
    FROM {TRANSACTIONS} AS alert LEFT JOIN txn_reviews AS review
        ON review.transaction_id = alert.transaction_id AND is_fraud IS NOT NULL
        AND reviewed_at >= load_date AND reviewed_at < load_date + 7
    WHERE amount > 50000
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reviewed_at, is_fraud DESC) = 1"""
