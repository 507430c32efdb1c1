"""DuckDB reference SQL for the scoring queries."""

from ledgersift.plans.inputs_sql import (
    PARSED_AMOUNT,
    ANOMALIES,
    FIELDS,
    FLAGGED,
    PARSED_TIME,
    TRANSACTIONS,
    format_detail_report,
    flagged,
    reason,
    zscore,
)

_POPULATION_FLAGGED = flagged(TRANSACTIONS, population=True)

CLEAN_AMOUNT = f"SELECT row_id, {PARSED_AMOUNT} AS amount FROM raw_txns"

PARSE_TIMESTAMP = f"SELECT row_id, {PARSED_TIME} AS txn_time FROM raw_txns"

DROP_INVALID_AMOUNTS = f"SELECT row_id, load_date, {FIELDS} FROM {TRANSACTIONS}"

ACCOUNT_PROFILE = f"""
    SELECT account_id, count(*) AS txn_count, avg(amount) AS mean_amount,
        stddev_pop(amount) AS population_deviation, stddev_samp(amount) AS sample_deviation,
        count(*) >= 11 AS can_flag
    FROM {TRANSACTIONS} GROUP BY account_id"""

SCORE_TRANSACTIONS = f"""
    SELECT row_id, account_id, amount,
        avg(amount) OVER account AS mean_amount, stddev_samp(amount) OVER account AS sample_deviation,
        zscore, coalesce({zscore("account", "stddev_pop")}, 0) AS signed_zscore,
        is_zscore_anomaly, is_amount_anomaly
    FROM {FLAGGED} WINDOW account AS (PARTITION BY account_id)"""

ACCOUNT_WINDOW_STATS = f"""
    SELECT row_id, account_id, amount, mean_amount, sample_deviation FROM ({SCORE_TRANSACTIONS})"""

ZSCORE_SAMPLE_ABS = f"SELECT row_id, account_id, amount, zscore FROM {FLAGGED}"

ZSCORE_POPULATION_SIGNED = (
    f"SELECT row_id, account_id, amount, zscore FROM {_POPULATION_FLAGGED}"
)

FLAG_ZSCORE = f"SELECT row_id, zscore, is_zscore_anomaly FROM {FLAGGED}"

FLAG_HIGH_AMOUNT = (
    f"SELECT row_id, amount, amount > 50000 AS is_amount_anomaly FROM {TRANSACTIONS}"
)

FILTER_ANOMALIES = f"SELECT row_id, account_id, amount, zscore FROM {ANOMALIES}"

ANOMALY_LABELS = f"SELECT row_id, anomaly_types FROM {ANOMALIES}"

EXPLODE_LABELS = f"SELECT row_id, unnest(anomaly_types) AS label FROM {ANOMALIES}"

REASON_TEXT = f"SELECT row_id, {reason()} AS reason FROM {ANOMALIES}"

REASON_TEXT_SIGNED = f"SELECT row_id, {reason(population=True)} AS reason FROM {_POPULATION_FLAGGED} WHERE is_anomaly"

ANOMALY_FLAT = f"SELECT {FIELDS}, anomaly_types, {reason()} AS reason FROM {ANOMALIES}"

ANOMALY_NESTED = f"""
    SELECT struct_pack({FIELDS}) AS data, anomaly_types, {reason(population=True)} AS reason
    FROM (SELECT * REPLACE ({PARSED_TIME} AS txn_time) FROM {_POPULATION_FLAGGED} WHERE is_anomaly)"""

ANOMALY_TOTAL = f"SELECT count(*) AS anomalies FROM {ANOMALIES}"

ANOMALY_TYPE_BREAKDOWN = (
    f"SELECT label, count(*) AS anomalies FROM ({EXPLODE_LABELS}) GROUP BY label"
)

BREAKDOWN_LINES = f"""
    SELECT label, printf('%-15s: %d', label, anomalies) AS report_line FROM ({ANOMALY_TYPE_BREAKDOWN})"""

ANOMALY_DETAIL_REPORT = f"SELECT row_id, {format_detail_report(population=False)} AS report FROM {ANOMALIES}"

ANOMALY_DETAIL_TEXT = f"SELECT row_id, {format_detail_report(population=True)} AS report FROM {_POPULATION_FLAGGED} WHERE is_anomaly"
