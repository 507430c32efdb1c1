"""DuckDB reference SQL for the screening queries."""

from ledgersift.plans.inputs_sql import (
    ANOMALIES,
    FLAGGED,
    TIMESTAMPED_TRANSACTIONS,
    TRANSACTIONS,
    Z_THRESHOLD,
    select_latest_versions,
    flagged,
    with_valid_times,
    zscore,
)

PEER_GROUP_ANOMALIES = f"""
    SELECT row_id, merchant, transaction_type, amount,
        count(*) OVER peers AS peer_count, avg(amount) OVER peers AS peer_mean, zscore, anomaly_types
    FROM {flagged(TRANSACTIONS, keys="merchant, transaction_type")}
    WINDOW peers AS (PARTITION BY merchant, transaction_type)
    QUALIFY is_anomaly"""

TRAILING_WINDOW_ANOMALIES = f"""
    SELECT row_id, account_id, txn_time, amount,
        count(*) OVER past AS baseline_count, avg(amount) OVER past AS baseline_mean, {zscore("past")} AS zscore
    FROM {TIMESTAMPED_TRANSACTIONS}
    WINDOW past AS (
        PARTITION BY account_id ORDER BY txn_time
        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
    QUALIFY baseline_count >= 10 AND abs(zscore) > {Z_THRESHOLD}"""

LEAVE_ONE_OUT_ANOMALIES = f"""
    SELECT row_id, account_id, amount,
        count(*) OVER rest AS other_count, avg(amount) OVER rest AS other_mean, {zscore("rest")} AS zscore,
        NOT is_zscore_anomaly AS missed_by_default
    FROM (SELECT * EXCLUDE (zscore) FROM {FLAGGED})
    WINDOW rest AS (
        PARTITION BY account_id ORDER BY row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY other_count >= 5 AND abs(zscore) > {Z_THRESHOLD}"""

ROBUST_MEDIAN_ANOMALIES = f"""
    WITH centred AS (
        SELECT row_id, account_id, amount, median(amount) OVER (PARTITION BY account_id) AS median_amount
        FROM {TRANSACTIONS}
    ), scaled AS (
        SELECT *, median(abs(amount - median_amount)) OVER (PARTITION BY account_id) AS median_deviation
        FROM centred
    )
    SELECT *, (amount - median_amount) / (1.4826 * median_deviation) AS score
    FROM scaled WHERE median_deviation > 0 AND abs(score) > {Z_THRESHOLD}"""

DAILY_ACTIVITY_ANOMALIES = f"""
    SELECT *,
        if(stddev_samp(txn_count) OVER account >= 1e-6,
            (txn_count - avg(txn_count) OVER account) / stddev_samp(txn_count) OVER account, 0) AS count_zscore,
        if(stddev_samp(total_amount) OVER account >= 1e-6,
            (total_amount - avg(total_amount) OVER account) / stddev_samp(total_amount) OVER account, 0)
            AS total_zscore
    FROM (
        SELECT account_id, txn_time::DATE AS txn_date, count(*) AS txn_count, sum(amount) AS total_amount
        FROM {TIMESTAMPED_TRANSACTIONS} GROUP BY ALL)
    WINDOW account AS (PARTITION BY account_id)
    QUALIFY count_zscore > {Z_THRESHOLD} OR total_zscore > {Z_THRESHOLD}"""

LOCATION_CHANGE_FLAGS = f"""
    SELECT row_id, account_id, txn_time, place AS txn_location,
        lag(row_id) OVER account AS previous_row_id, lag(place) OVER account AS previous_location,
        date_diff('minute', lag(txn_time) OVER account, txn_time)::INTEGER AS minutes_apart
    FROM (SELECT *, lower(trim(txn_location, ' ')) AS place FROM {TIMESTAMPED_TRANSACTIONS})
    WHERE account_id IS NOT NULL AND place <> ''
    WINDOW account AS (PARTITION BY account_id ORDER BY txn_time, row_id)
    QUALIFY place <> previous_location AND minutes_apart <= 60"""

SPLIT_AMOUNT_FLAGS = f"""
    SELECT row_id, account_id, txn_time, amount,
        count(*) OVER recent AS piece_count, sum(amount) OVER recent AS total_amount
    FROM {TIMESTAMPED_TRANSACTIONS} WHERE account_id IS NOT NULL AND amount > 5000 AND amount <= 50000
    WINDOW recent AS (PARTITION BY account_id ORDER BY txn_time RANGE INTERVAL 1439 MINUTE PRECEDING)
    QUALIFY round(total_amount, 2) > 50000"""

_CHARGES = f"(FROM {TIMESTAMPED_TRANSACTIONS} WHERE amount > 0 AND account_id IS NOT NULL AND merchant IS NOT NULL)"

DOUBLE_CHARGES = f"""
    SELECT transaction_id, lag(transaction_id) OVER same AS previous_transaction_id,
        account_id, merchant, amount, txn_time,
        date_diff('minute', lag(txn_time) OVER same, txn_time)::INTEGER AS minutes_apart
    FROM {select_latest_versions(_CHARGES)}
    WINDOW same AS (PARTITION BY account_id, merchant, amount ORDER BY txn_time, row_id)
    QUALIFY minutes_apart <= 10"""

ACCOUNT_BASELINE_DRIFT = f"""
    WITH months AS (
        SELECT account_id, date_trunc('month', txn_time)::DATE AS txn_month, count(*) AS txn_count,
            avg(amount) AS mean_amount,
            CASE WHEN count(*) >= 11 AND min(amount) < max(amount) THEN stddev_samp(amount) END AS deviation
        FROM {TIMESTAMPED_TRANSACTIONS} GROUP BY 1, 2
    )
    SELECT this.account_id, this.txn_month, this.txn_count, this.mean_amount,
        earlier.mean_amount AS previous_mean,
        (this.mean_amount - earlier.mean_amount) / earlier.deviation AS shift,
        coalesce(abs(shift) > {Z_THRESHOLD}, false) AS drifted
    FROM months this LEFT JOIN months earlier
        ON earlier.account_id IS NOT DISTINCT FROM this.account_id
        AND earlier.txn_month + INTERVAL 1 MONTH = this.txn_month"""

_CLIPPING_CTES = "".join(f""", kept_{step + 1} AS MATERIALIZED (
        SELECT account_id, amount, total,
            rounds + max(is_outlier::INTEGER) OVER (PARTITION BY account_id) AS rounds
        FROM (
            SELECT *, coalesce(abs({zscore("account")}) > {Z_THRESHOLD}, false) AS is_outlier
            FROM kept_{step} WINDOW account AS (PARTITION BY account_id))
        QUALIFY NOT is_outlier)""" for step in range(10))

SIGMA_CLIPPED_PROFILES = f"""
    WITH kept_0 AS (
        SELECT account_id, amount, count(*) OVER (PARTITION BY account_id) AS total, 0 AS rounds
        FROM {TRANSACTIONS}){_CLIPPING_CTES}
    SELECT account_id, max(rounds) AS rounds, count(*) AS kept, max(total) - count(*) AS removed,
        avg(amount) AS clipped_mean, stddev_samp(amount) AS clipped_deviation
    FROM kept_10 GROUP BY account_id"""

ANOMALY_RINGS = f"""
    WITH RECURSIVE spokes AS (
        SELECT DISTINCT account_id, min(account_id) OVER (PARTITION BY merchant, txn_time::DATE) AS hub
        FROM {with_valid_times(ANOMALIES)} WHERE account_id IS NOT NULL AND merchant IS NOT NULL
    ), links(one, other) AS (
        SELECT account_id, hub FROM spokes WHERE account_id <> hub
        UNION SELECT hub, account_id FROM spokes WHERE account_id <> hub
    ), reached(start, account_id) AS (
        SELECT one, one FROM links GROUP BY one HAVING one < min(other)
        UNION SELECT start, other FROM reached JOIN links ON one = account_id AND other > start
    )
    SELECT account_id, min(start) AS ring_id, count(*) OVER (PARTITION BY min(start)) AS ring_size
    FROM reached GROUP BY account_id"""

_PROPAGATION_CTES = "".join(f""", risk_{step + 1} AS MATERIALIZED (
        SELECT account_id, own_rate, coalesce(own_rate / 2 + avg(merchant_risk) / 2, own_rate) AS risk
        FROM risk_0 LEFT JOIN (
            SELECT account_id, avg(risk) OVER (PARTITION BY merchant) AS merchant_risk
            FROM links JOIN risk_{step} USING (account_id)) USING (account_id)
        GROUP BY account_id, own_rate)""" for step in range(10))

RISK_PROPAGATION = f"""
    WITH known AS (FROM {FLAGGED} WHERE account_id IS NOT NULL),
    links AS (SELECT DISTINCT account_id, merchant FROM known WHERE merchant IS NOT NULL),
    risk_0 AS (
        SELECT account_id, avg(is_anomaly::INTEGER) AS own_rate, own_rate AS risk
        FROM known GROUP BY account_id){_PROPAGATION_CTES}
    FROM risk_10"""
