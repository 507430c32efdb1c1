"""DuckDB reference SQL for the review queries."""

from ledgersift.plans.inputs_sql import (
    ANOMALIES,
    FLAGGED,
    PARSED_TIME,
    Z_THRESHOLD,
    select_latest_versions,
    latest_per_key,
    with_valid_times,
    zscore,
)

_LATEST_REVIEWS = latest_per_key(
    "txn_reviews WHERE is_fraud IS NOT NULL",
    "transaction_id",
    "reviewed_at DESC, is_fraud DESC",
)
_LABELLED = f"(FROM {select_latest_versions(FLAGGED)} JOIN {_LATEST_REVIEWS} USING (transaction_id))"

DAILY_REVIEW_QUEUE = f"""
    SELECT load_date,
        row_number() OVER (PARTITION BY load_date ORDER BY round(zscore, 6) DESC, amount DESC, row_id)::INTEGER
            AS queue_no,
        row_id, transaction_id, account_id, amount, zscore
    FROM {ANOMALIES} QUALIFY queue_no <= 20"""

ACCOUNT_RISK_RANKING = f"""
    SELECT account_id, txn_count, anomalies, money::DOUBLE AS flagged_amount,
        rank() OVER (ORDER BY money DESC) AS risk_rank,
        coalesce(sum(money) OVER (ORDER BY money DESC) / nullif(sum(money) OVER (), 0), 0) AS cumulative_share
    FROM (
        SELECT account_id, count(*) AS txn_count, count(*) FILTER (is_anomaly) AS anomalies,
            sum(abs(amount)::VARCHAR::DECIMAL(38, 2)) FILTER (is_anomaly) AS money
        FROM {FLAGGED} GROUP BY account_id HAVING anomalies > 0)"""

ANOMALY_EPISODES = f"""
    WITH marked AS (
        SELECT *, txn_time > lag(txn_time) OVER (PARTITION BY account_id ORDER BY txn_time) + INTERVAL 60 MINUTE
            AS after_pause
        FROM {with_valid_times(ANOMALIES)}
    ), numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_id ORDER BY txn_time) AS episode
        FROM marked
    )
    SELECT account_id, min(txn_time) AS started_at, max(txn_time) AS ended_at, count(*) AS anomalies,
        sum(amount) AS total_amount, count(DISTINCT merchant) AS merchants
    FROM numbered GROUP BY account_id, episode"""

ANOMALY_CONTEXT = f"""
    SELECT row_id, account_id, amount,
        coalesce(list(amount) OVER (
            PARTITION BY account_id ORDER BY txn_time, row_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), [])
            AS previous_amounts,
        count(*) OVER (
            PARTITION BY account_id ORDER BY txn_time
            RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 24 HOUR FOLLOWING) - 1 AS nearby_count,
        merchant IS NOT NULL
            AND row_number() OVER (PARTITION BY account_id, merchant ORDER BY txn_time, row_id) = 1
            AS new_merchant
    FROM {with_valid_times(FLAGGED)} QUALIFY is_anomaly"""

ANOMALY_RATE_CUBE = f"""
    SELECT grouping(merchant, transaction_type, txn_location)::INTEGER AS rolled_up,
        merchant, transaction_type, txn_location,
        count(*) AS txn_count, count(*) FILTER (is_anomaly) AS anomalies, anomalies / txn_count AS anomaly_rate
    FROM {FLAGGED} GROUP BY CUBE (merchant, transaction_type, txn_location) HAVING count(*) > 0"""

DAILY_ANOMALY_TREND = f"""
    SELECT *, avg(anomaly_rate) OVER (ORDER BY txn_date ROWS 2 PRECEDING) AS moving_rate
    FROM (
        SELECT txn_time::DATE AS txn_date, count(*) AS txn_count,
            count(*) FILTER (is_zscore_anomaly) AS zscore_anomalies,
            count(*) FILTER (is_amount_anomaly) AS high_amounts,
            count(*) FILTER (is_anomaly) AS anomalies, anomalies / txn_count AS anomaly_rate
        FROM {with_valid_times(FLAGGED)} GROUP BY 1)"""

HEAVY_HITTER_KEYS = f"""
    WITH found AS (SELECT account_id, merchant, txn_location FROM {ANOMALIES})
    SELECT field_name, field_value, count(*) AS anomalies
    FROM found UNPIVOT (field_value FOR field_name IN (account_id, merchant, txn_location))
    GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM found)"""

COMPARE_DETECTOR_VARIANTS = f"""
    SELECT row_id, account_id, amount, zscore AS sample_zscore,
        {zscore("account", "stddev_pop")} AS population_zscore,
        is_zscore_anomaly AS variants_agree, is_amount_anomaly AS is_high_amount
    FROM {FLAGGED} WINDOW account AS (PARTITION BY account_id)
    QUALIFY is_zscore_anomaly OR abs(population_zscore) > {Z_THRESHOLD}"""

THRESHOLD_SWEEP = f"""
    WITH pairs AS (
        SELECT z_limit, unnest([10000, 25000, 50000, 100000, 250000]) AS amount_limit
        FROM (SELECT unnest([2, 2.5, 3, 3.5, 4, 5])::DOUBLE AS z_limit))
    SELECT z_limit, amount_limit,
        count(*) FILTER (zscore > z_limit + 1e-9) AS zscore_hits,
        count(*) FILTER (amount > amount_limit) AS amount_hits,
        count(row_id) AS anomalies,
        count(DISTINCT [account_id]) FILTER (row_id IS NOT NULL) AS accounts
    FROM pairs LEFT JOIN {FLAGGED} ON zscore > z_limit + 1e-9 OR amount > amount_limit
    GROUP BY ALL"""

RULE_PRECISION_RECALL = f"""
    WITH outcomes AS (
        SELECT is_fraud, unnest(['zscore', 'amount', 'either', 'both']) AS rule_name,
            unnest([is_zscore_anomaly, is_amount_anomaly, is_anomaly, is_zscore_anomaly AND is_amount_anomaly])
                AS fires
        FROM {_LABELLED})
    SELECT rule_name,
        count(*) FILTER (fires) AS flagged,
        count(*) FILTER (fires AND is_fraud) AS caught,
        count(*) FILTER (NOT fires AND is_fraud) AS missed,
        caught / nullif(flagged, 0) AS precision_rate,
        caught / nullif(caught + missed, 0) AS recall_rate
    FROM (SELECT unnest(['zscore', 'amount', 'either', 'both']) AS rule_name) LEFT JOIN outcomes USING (rule_name)
    GROUP BY rule_name"""

TUNE_THRESHOLDS = f"""
    WITH tried AS (
        SELECT *, unnest(range(5000, 100001, 5000))::INTEGER AS amount_limit
        FROM (SELECT transaction_type, amount, zscore, is_fraud, unnest(range(4, 25)) / 4 AS z_limit FROM {_LABELLED})
    ), outcomes AS (
        SELECT *, zscore > z_limit + 1e-9 OR amount > amount_limit AS fires FROM tried
    )
    SELECT transaction_type, z_limit, amount_limit,
        2 * count(*) FILTER (fires AND is_fraud) / (count(*) FILTER (fires) + count(*) FILTER (is_fraud)) AS f1
    FROM outcomes GROUP BY 1, 2, 3 HAVING bool_or(is_fraud)
    QUALIFY row_number() OVER (PARTITION BY transaction_type ORDER BY f1 DESC, z_limit DESC, amount_limit DESC) = 1"""

_RULE_FEATURES = (
    "merchant",
    "transaction_type",
    "txn_location",
    "day_part",
    "amount_digits",
)

MINE_FRAUD_RULES = f"""
    WITH qualified AS (
        SELECT {", ".join(_RULE_FEATURES)}, count(*) AS txn_count, count(*) FILTER (is_fraud) AS frauds,
            frauds / txn_count AS precision_rate, grouping({", ".join(_RULE_FEATURES)}) AS left_open
        FROM (
            SELECT *, (hour({PARSED_TIME}) // 6)::INTEGER AS day_part,
                length(printf('%.0f', floor(abs(amount))))::INTEGER AS amount_digits
            FROM {_LABELLED})
        GROUP BY CUBE ({", ".join(_RULE_FEATURES)})
        HAVING frauds >= 5 AND precision_rate > 0.5 AND left_open < 31
            AND {" AND ".join(f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in _RULE_FEATURES)})
    SELECT * EXCLUDE left_open FROM qualified AS whole
    WHERE NOT EXISTS (
        FROM qualified AS part WHERE part.left_open <> whole.left_open
            AND {" AND ".join(f"(part.{name} IS NULL OR part.{name} = whole.{name})" for name in _RULE_FEATURES)})"""
