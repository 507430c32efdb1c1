"""DuckDB expressions and subqueries shared by the reference SQL modules."""

FIELDS = "txn_time, transaction_id, account_id, amount, merchant, transaction_type, txn_location"
BAR_COLUMNS = "bar_time, open_price, high_price, low_price, close_price, volume"

# Three standard deviations, plus a tolerance for floating-point error.
Z_THRESHOLD = "3.000000001"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_strict_number(expr: str) -> str:
    """Return SQL that parses a finite decimal number without commas, yielding null for invalid input."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END"


def format_double(expr: str) -> str:
    """Return SQL that formats a double like the JVM: plain for 0 and magnitudes in [0.001, 1e7), else like 1.25E7."""
    digits = rf"trim(regexp_replace({expr}::VARCHAR, 'e.*|[-.]', '', 'g'), '0')"
    exponent = f"split_part(printf('%.16e', {expr}), 'e', 2)::INTEGER"
    return f"""
        CASE WHEN {expr} = 0 OR (abs({expr}) >= 0.001 AND abs({expr}) < 1e7) THEN {expr}::VARCHAR
        ELSE if({expr} < 0, '-', '') || {digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0')
            || 'E' || {exponent} END"""


def zscore(window: str, stddev_func: str = "stddev_samp") -> str:
    """Return SQL for the signed z-score of `amount` over `window`, yielding null if all amounts are equal."""
    return f"""
        CASE WHEN min(amount) OVER {window} < max(amount) OVER {window}
        THEN (amount - avg(amount) OVER {window}) / {stddev_func}(amount) OVER {window} END"""


def with_anomaly_flags(scored_relation: str) -> str:
    """Return a subquery that adds anomaly flags and labels based on the `zscore` and `amount` columns."""
    return f"""(
        SELECT *,
            coalesce(abs(zscore) > {Z_THRESHOLD}, false) AS is_zscore_anomaly,
            amount > 50000 AS is_amount_anomaly,
            is_zscore_anomaly OR is_amount_anomaly AS is_anomaly,
            if(is_zscore_anomaly, ['Z-Score Anomaly'], []) || if(is_amount_anomaly, ['High Amount'], [])
                AS anomaly_types
        FROM {scored_relation})"""


def flagged(relation: str, population: bool = False, keys: str = "account_id") -> str:
    """Return a subquery that computes each row's z-score over its whole group and applies `with_anomaly_flags`."""
    score = zscore("whole", "stddev_pop") if population else f"abs({zscore('whole')})"
    return with_anomaly_flags(
        f"(SELECT *, coalesce({score}, 0) AS zscore FROM {relation} WINDOW whole AS (PARTITION BY {keys}))"
    )


def reason(population: bool = False) -> str:
    """Return SQL that builds the anomaly explanation for a row from `with_anomaly_flags`."""
    formatted_score = (
        "printf('%.2f', zscore)" if population else "format('{:,.2f}', zscore)"
    )
    prefix = f"'Transaction amount ' || {format_double('amount')}"
    return f"""concat_ws('; ',
        CASE WHEN is_zscore_anomaly THEN {prefix} || ' (z-score: ' || {formatted_score} || ') is unusual.' END,
        CASE WHEN is_amount_anomaly THEN {prefix} || ' exceeds threshold.' END)"""


def format_detail_report(population: bool) -> str:
    """Return SQL that formats a row from `with_anomaly_flags` as a multiline report entry."""
    return f"""concat_ws(chr(10),
        'Time: ' || coalesce(txn_time, 'null'),
        'Types: ' || array_to_string(anomaly_types, ', '),
        'Reason: ' || {reason(population)},
        'Transaction Details:',
        '  TransactionID: ' || coalesce(transaction_id, 'null'),
        '  AccountID: ' || coalesce(account_id, 'null'),
        '  Amount: ' || {format_double("amount")},
        '  Merchant: ' || coalesce(merchant, 'null'),
        '  TransactionType: ' || coalesce(transaction_type, 'null'),
        '  Location: ' || coalesce(txn_location, 'null'),
        repeat('-', 50))"""


PARSED_AMOUNT = parse_strict_number("replace(amount, ',', '')")

PARSED_TIME = r"""
    CASE WHEN regexp_full_match(txn_time, ' *\d\d?-\d\d?-\d{4} \d\d?:\d\d? *') AND txn_time NOT LIKE '%-0000 %'
    THEN try_strptime(trim(txn_time), '%d-%m-%Y %H:%M') END"""


def with_valid_amounts(relation: str) -> str:
    """Return a subquery that parses `amount` as a double and drops rows where it is invalid."""
    return f"(FROM (SELECT * REPLACE ({PARSED_AMOUNT} AS amount) FROM {relation}) WHERE amount IS NOT NULL)"


def with_valid_times(relation: str) -> str:
    """Return a subquery that parses `txn_time` as a timestamp and drops rows where it is invalid."""
    return f"(FROM (SELECT * REPLACE ({PARSED_TIME} AS txn_time) FROM {relation}) WHERE txn_time IS NOT NULL)"


def latest_per_key(relation: str, keys: str, order_by: str) -> str:
    """Return a subquery that keeps the latest row per key. `order_by` must sort newest first."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def select_latest_versions(relation: str) -> str:
    """Return a subquery that keeps the latest row for each non-null transaction ID."""
    return latest_per_key(
        f"{relation} WHERE transaction_id IS NOT NULL", "transaction_id", "row_id DESC"
    )


TRANSACTIONS = with_valid_amounts("raw_txns")
TIMESTAMPED_TRANSACTIONS = with_valid_times(TRANSACTIONS)
FLAGGED = flagged(TRANSACTIONS)
ANOMALIES = f"(FROM {FLAGGED} WHERE is_anomaly)"

CSV_LINES = """(
    SELECT file_id, line_no, len(field) AS field_count,
        field[1] AS txn_time, field[2] AS transaction_id, field[3] AS account_id, field[4] AS amount,
        field[5] AS merchant, field[6] AS transaction_type, field[7] AS txn_location, line_text
    FROM (
        SELECT *, [
            nullif(if(text LIKE '"%"', replace(text[2:-2], '""', '"'), text), '')
            FOR text IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS field
        FROM txn_csv_lines WHERE line_no > 1))"""

IS_COMPLETE = """coalesce(
    bar_time IS NOT NULL AND volume IS NOT NULL AND isfinite(open_price) AND isfinite(high_price)
    AND isfinite(low_price) AND isfinite(close_price), false)"""
COMPLETE_BARS = f"(FROM price_bars WHERE {IS_COMPLETE})"
DEDUPLICATED_BARS = latest_per_key(COMPLETE_BARS, "symbol, bar_time", "bar_id DESC")
FINITE_BARS = f"""(
    SELECT * REPLACE (
        {finite_or_null("open_price")} AS open_price, {finite_or_null("high_price")} AS high_price,
        {finite_or_null("low_price")} AS low_price, {finite_or_null("close_price")} AS close_price)
    FROM price_bars)"""
CLOSES = latest_per_key(
    "price_bars WHERE bar_time IS NOT NULL AND isfinite(close_price) AND close_price > 0",
    "symbol, bar_time",
    "bar_id DESC",
)
