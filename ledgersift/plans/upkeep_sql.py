"""DuckDB SQL equivalents of the `upkeep` queries, treating all input as a single batch."""

from ledgersift.plans.inputs_sql import (
    PARSED_AMOUNT,
    BAR_COLUMNS,
    FIELDS,
    FINITE_BARS,
    IS_COMPLETE,
    PARSED_TIME,
    TRANSACTIONS,
    select_latest_versions,
    flagged,
    with_anomaly_flags,
    latest_per_key,
    with_valid_amounts,
    zscore,
)

_LATEST_CORRECTIONS = latest_per_key(
    "txn_corrections WHERE transaction_id IS NOT NULL",
    "transaction_id",
    "changed_at DESC, change_id DESC",
)

DELIVERY_QUALITY_REPORT = f"""
    SELECT load_date, count(*) AS row_count,
        count(*) FILTER (value IS NULL) AS invalid_amounts,
        count(*) FILTER (day IS NULL) AS invalid_times,
        count(*) FILTER (day < load_date) AS late_rows,
        count(*) FILTER (day > load_date) AS future_rows,
        count(*) FILTER (account_id IS NULL) AS null_accounts,
        count(*) FILTER (transaction_id IS NOT NULL AND arrival > 1) AS resent_rows
    FROM (
        SELECT *, {PARSED_AMOUNT} AS value, ({PARSED_TIME})::DATE AS day,
            row_number() OVER (PARTITION BY transaction_id ORDER BY row_id) AS arrival
        FROM raw_txns)
    GROUP BY load_date"""

MISSPELLED_ACCOUNTS = """
    SELECT *, first(account_id) OVER alike AS usual_id, first(row_count) OVER alike AS usual_row_count
    FROM (SELECT account_id, count(*) AS row_count FROM raw_txns WHERE account_id IS NOT NULL GROUP BY 1)
    WINDOW alike AS (PARTITION BY upper(trim(account_id, ' ')) ORDER BY row_count DESC, account_id)
    QUALIFY account_id <> usual_id"""

BAR_QUALITY_REPORT = f"""
    SELECT symbol, count(*) AS row_count,
        count(*) FILTER (NOT {IS_COMPLETE}) AS incomplete,
        count(*) FILTER ({IS_COMPLETE} AND (
            least(open_price, high_price, low_price, close_price) <= 0 OR volume < 0
            OR open_price NOT BETWEEN low_price AND high_price
            OR close_price NOT BETWEEN low_price AND high_price)) AS inconsistent,
        count(bar_time) - count(DISTINCT bar_time) AS repeated_times,
        count(*) FILTER (bar_time < newest) AS late_rows,
        max(nullif(epoch_us(bar_time) - epoch_us(previous), 0)) // 1000000 AS longest_gap_seconds
    FROM (
        SELECT *, max(bar_time) OVER (PARTITION BY symbol ORDER BY bar_id) AS newest,
            lag(bar_time) OVER (PARTITION BY symbol ORDER BY bar_time) AS previous
        FROM price_bars)
    GROUP BY symbol"""

DEDUPE_TRANSACTIONS = f"""
    SELECT row_id, {FIELDS}, count(*) OVER same AS copies,
        min(amount) OVER same <> max(amount) OVER same AS amounts_differ
    FROM {TRANSACTIONS}
    WINDOW same AS (PARTITION BY transaction_id, if(transaction_id IS NULL, row_id, 0))
    QUALIFY row_id = max(row_id) OVER same"""

MERGE_CORRECTIONS = f"""
    SELECT {FIELDS}, NULL::BIGINT AS change_id
    FROM {select_latest_versions("raw_txns")} ANTI JOIN txn_corrections USING (transaction_id)
    UNION ALL
    SELECT {FIELDS}, change_id FROM {_LATEST_CORRECTIONS} WHERE NOT is_delete"""

RESCORE_AFTER_CORRECTIONS = f"""
    WITH earlier AS (FROM {flagged(with_valid_amounts(select_latest_versions("raw_txns")))} WHERE is_anomaly),
    later AS (FROM {flagged(with_valid_amounts(f"({MERGE_CORRECTIONS})"))} WHERE is_anomaly)
    SELECT *, transaction_id IN (SELECT transaction_id FROM {_LATEST_CORRECTIONS}) AS corrected
    FROM (
        SELECT transaction_id, 'cleared' AS outcome, account_id, amount
        FROM earlier ANTI JOIN later USING (transaction_id)
        UNION ALL
        SELECT transaction_id, 'raised', account_id, amount FROM later ANTI JOIN earlier USING (transaction_id))"""

_SCORED_ON_DELIVERY = f"""(
    SELECT *, count(*) OVER arrived AS baseline_count, coalesce(abs({zscore("arrived")}), 0) AS zscore
    FROM {TRANSACTIONS} WINDOW arrived AS (PARTITION BY account_id ORDER BY load_date))"""

DAILY_DETECTION_BACKFILL = f"""
    SELECT row_id, load_date, account_id, amount, baseline_count, zscore, anomaly_types
    FROM {with_anomaly_flags(_SCORED_ON_DELIVERY)} WHERE is_anomaly"""

UPSERT_BARS_REFRESH_AVERAGE = f"""
    SELECT symbol, {BAR_COLUMNS}, bar_id,
        avg(close_price) OVER (PARTITION BY symbol ORDER BY bar_time ROWS 2 PRECEDING) AS moving_avg
    FROM {latest_per_key(f"{FINITE_BARS} WHERE bar_time IS NOT NULL", "symbol, bar_time", "bar_id DESC")}"""

TRANSACTION_AUDIT_TRAIL = f"""
    SELECT transaction_id, row_number() OVER history::INTEGER AS version_no,
        changed_at AS valid_from, lead(changed_at) OVER history AS valid_to, change_id,
        coalesce(is_delete, false) AS is_delete, txn_time, account_id, amount, merchant, transaction_type, txn_location
    FROM (
        FROM {select_latest_versions("raw_txns")}
        UNION ALL BY NAME SELECT DISTINCT * FROM txn_corrections WHERE transaction_id IS NOT NULL)
    WINDOW history AS (PARTITION BY transaction_id ORDER BY changed_at NULLS FIRST, change_id)"""
