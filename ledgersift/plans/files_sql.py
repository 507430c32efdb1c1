"""DuckDB reference SQL for the file queries, reading directly from the line archives."""

from ledgersift.plans.inputs_sql import (
    PARSED_AMOUNT,
    BAR_COLUMNS,
    CSV_LINES,
    FIELDS,
    PARSED_TIME,
    Z_THRESHOLD,
    format_detail_report,
    flagged,
    latest_per_key,
    reason,
    parse_strict_number,
    with_valid_amounts,
)

_STRICT_PARSED_LINES = f"""(
    SELECT *, CASE WHEN field_count < 7 THEN 'short' WHEN txn_time IS NULL THEN 'time'
        WHEN amount IS NULL THEN 'amount' END AS fault
    FROM (SELECT * REPLACE ({PARSED_TIME} AS txn_time, {parse_strict_number("amount")} AS amount) FROM {CSV_LINES}))"""
_ACCEPTED_FILE_ROWS = f"(FROM {_STRICT_PARSED_LINES} QUALIFY count(fault) OVER (PARTITION BY file_id) = 0)"
_LENIENT_ANOMALIES = f"(FROM {flagged(with_valid_amounts(CSV_LINES))} WHERE is_anomaly)"
_STRICT_ANOMALIES = (
    f"(FROM {flagged(_ACCEPTED_FILE_ROWS, population=True)} WHERE is_anomaly)"
)

_NUMBERED_BAR_LINES = rf"""(
    SELECT file_id, line_no, symbol, nullif(field[1], '') AS bar_time,
        {parse_strict_number("field[2]")} AS open_price, {parse_strict_number("field[3]")} AS high_price,
        {parse_strict_number("field[4]")} AS low_price, {parse_strict_number("field[5]")} AS close_price,
        CASE WHEN regexp_full_match(field[6], '[+-]?\d+') THEN try_cast(field[6] AS INTEGER) END AS volume
    FROM (
        SELECT *, string_split(line_text, chr(9)) AS field
        FROM bar_tsv_lines WHERE line_no > 1 AND regexp_matches(line_text, '\S')))"""
_BAR_LINES = f"(SELECT * EXCLUDE (file_id, line_no) FROM {_NUMBERED_BAR_LINES})"
_BAR_TIME = r"""
    CASE WHEN regexp_full_match(bar_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    THEN try_strptime(bar_time, '%Y-%m-%d %H:%M:%S') END"""


def _build_summary_sql(anomalies_sql: str) -> str:
    return f"""
        WITH found AS {anomalies_sql}
        SELECT 'Total' AS label, count(*) AS anomalies, 'Total anomalies detected: ' || count(*) AS report_line
        FROM found
        UNION ALL
        SELECT label, count(*), printf('%-15s: %d', label, count(*))
        FROM (SELECT unnest(anomaly_types) AS label FROM found) GROUP BY label"""


DETECT_ANOMALIES_SAMPLE = (
    f"SELECT {FIELDS}, anomaly_types, {reason()} AS reason FROM {_LENIENT_ANOMALIES}"
)

DETECT_ANOMALIES_POPULATION = f"""
    SELECT struct_pack({FIELDS}) AS data, anomaly_types, {reason(population=True)} AS reason
    FROM {_STRICT_ANOMALIES}"""

ANOMALY_SUMMARY_SAMPLE = _build_summary_sql(_LENIENT_ANOMALIES)

ANOMALY_SUMMARY_POPULATION = _build_summary_sql(_STRICT_ANOMALIES)

ANOMALY_REPORT_JOB = f"SELECT {format_detail_report(population=False)} AS report FROM {_LENIENT_ANOMALIES}"

READ_TRANSACTIONS_LENIENT = (
    rf"SELECT {FIELDS} FROM {CSV_LINES} WHERE regexp_matches(line_text, '\S')"
)

READ_TRANSACTIONS_STRICT = f"SELECT {FIELDS} FROM {_ACCEPTED_FILE_ROWS}"

VALIDATE_TRANSACTION_FILES = f"""
    SELECT file_id,
        count(line_no) AS data_lines,
        count(*) FILTER (fault = 'short') AS short_lines,
        count(*) FILTER (fault = 'time') AS bad_times,
        count(*) FILTER (fault = 'amount') AS bad_amounts,
        min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line,
        count(fault) = 0 AS accepted
    FROM (SELECT DISTINCT file_id FROM txn_csv_lines) LEFT JOIN {_STRICT_PARSED_LINES} USING (file_id)
    GROUP BY file_id"""

LOAD_TRANSACTIONS_TABLE = f"""
    SELECT {FIELDS}, date_trunc('month', txn_time)::DATE AS txn_month
    FROM (SELECT * REPLACE ({PARSED_TIME} AS txn_time) FROM {with_valid_amounts(CSV_LINES)})"""

QUARANTINED_TRANSACTIONS = (
    f"FROM ({READ_TRANSACTIONS_LENIENT}) WHERE {PARSED_AMOUNT} IS NULL"
)

READ_BARS_INFERRED = f"SELECT * REPLACE ({_BAR_TIME} AS bar_time) FROM {_BAR_LINES}"

CHART_FROM_BAR_FILES = f"""
    WITH bars AS (
        SELECT *, row_number() OVER (chart ORDER BY file_id, line_no) - 1 AS bar_index,
            max(greatest(high_price, open_price, close_price)) OVER chart AS top,
            nullif(top - min(least(low_price, open_price, close_price)) OVER chart, 0) AS height,
            coalesce(volume / nullif(max(volume) OVER chart, 0), 0) AS volume_share
        FROM (SELECT * REPLACE ({_BAR_TIME} AS bar_time) FROM {_NUMBERED_BAR_LINES})
        WHERE COLUMNS(*) IS NOT NULL WINDOW chart AS (PARTITION BY symbol)
    ), measures AS (
        SELECT symbol, {BAR_COLUMNS}, unnest(['Price Move', 'Price Range', 'Volume']) AS label,
            unnest([close_price - open_price, high_price - low_price, volume]) AS value
        FROM {latest_per_key("bars", "symbol, bar_time", "bar_index DESC")}
    ), fired AS (
        SELECT *, stddev_samp(value) OVER measure AS deviation FROM measures
        WINDOW measure AS (PARTITION BY symbol, label)
        QUALIFY deviation >= 1e-9 AND abs(value - avg(value) OVER measure) / deviation > {Z_THRESHOLD}
    ), captions AS (
        SELECT symbol, {BAR_COLUMNS}, string_agg(label, ',' ORDER BY label) AS labels FROM fired GROUP BY ALL
    )
    SELECT symbol, bar_index, bar_time,
        coalesce((top - open_price) / height, 0) AS open_y, coalesce((top - high_price) / height, 0) AS high_y,
        coalesce((top - low_price) / height, 0) AS low_y, coalesce((top - close_price) / height, 0) AS close_y,
        volume_share, if(close_price > open_price, 'up', 'down') AS direction,
        if(bar_index = min(bar_index) OVER (PARTITION BY symbol, {BAR_COLUMNS}), labels, NULL) AS caption
    FROM bars LEFT JOIN captions USING (symbol, {BAR_COLUMNS})"""

MOVING_AVERAGE_JOB = f"""
    SELECT *, avg(close_price) OVER (
        PARTITION BY symbol
        ORDER BY bar_time NULLS FIRST, close_price NULLS FIRST, open_price NULLS FIRST,
            high_price NULLS FIRST, low_price NULLS FIRST, volume NULLS FIRST
        ROWS 2 PRECEDING) AS moving_avg
    FROM ({READ_BARS_INFERRED})"""

READ_BARS_TYPED = f"FROM {_BAR_LINES} WHERE COLUMNS(*) IS NOT NULL"

_NULL_FIELD_NAMES = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in BAR_COLUMNS.split(", ")
)

REJECTED_BAR_LINES = f"SELECT *, concat_ws(', ', {_NULL_FIELD_NAMES}) AS missing FROM {_BAR_LINES} WHERE missing <> ''"

WRITE_CSV_OVERWRITE = f"SELECT bar_id, symbol, {BAR_COLUMNS} FROM price_bars"
