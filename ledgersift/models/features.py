"""Behavioural features that compare each transaction with its account's profile and with all transactions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.operators.cut_points import CHUNK_COL
from ledgersift.operators.group_sizes import SMALL_GROUP
from ledgersift.operators.joins import join_groups, null_safe_join
from ledgersift.operators.series import Series
from ledgersift.operators.sieve import split_by_bloom_filter
from ledgersift.session import get_shuffle_partitions
from ledgersift.transactions.cleaning import with_parsed_times
from ledgersift.transactions.detector import ACCOUNT_KEY
from ledgersift.workspace import materialize

# Schema of the features that depend only on the rows of a transaction's own account.
ACCOUNT_FEATURES = (
    "row_id bigint, load_date date, transaction_id string, account_id string, amount double, kind string, "
    "hour int, level double, account_rows bigint, level_offset double, level_score double, "
    "merchant_rarity double, location_rarity double"
)

# Profiles hold running totals per account, per account and merchant, and per account and location.
# Only per-account profiles have level sums. Levels are non-negative, so totals never decrease.
# Levels are quantized to integer steps because Spark drops fractional digits when it adds sums of sums.
_STEPS_PER_LEVEL = 10_000
HABIT_KEY = ("account_id", "trait", "name")
HABITS = "account_id string, trait string, name bigint, rows bigint, sum decimal(38, 0), sum_of_squares decimal(38, 0)"
_SUMS = ("sum", "sum_of_squares")
_TOTALS = ("rows", *_SUMS)
_NAMED_TRAITS = ("merchant", "location")
_TRAITS = ("account", *_NAMED_TRAITS)
_ARRIVAL = ("load_date", "row_id")

# Each task sorts its rows once per trait. AQE sizes partitions by compressed bytes and would make them too large.
_ROWS_PER_TASK = 200_000

# Pseudo-count of the unit-variance prior, which prevents extreme z-scores for short histories.
PRIOR_ROWS = 5


def build_behaviour_features(
    transactions: DataFrame, row_filter: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Compute `ACCOUNT_FEATURES`, `hour_share` and `overall_score` per row. Only `kind` and `hour` can be null.

    * `level` is ln(1 + |amount|), and `level_offset` is its deviation from the account's mean.
    * `level_score` is its z-score within the account; `overall_score` is its z-score across all rows.
    * `hour_share` is the fraction of all rows in that hour of the day, or 1/24 for an unknown hour.
    * `merchant_rarity` is the reciprocal of the account's row count for the merchant, or 0 if the merchant is null.
    * `location_rarity` is the fraction of the account's rows not at this location, or 0 if the location is null.

    `row_filter` optionally selects the output rows by ids and `load_date`. Profiles are always built from all rows.
    """
    rows = materialize(_select_base_columns(transactions), compact=True)
    count, *sums = rows.agg(F.count("*"), *_level_sums()).first()
    global_totals = [F.lit(total) for total in (count, *sums)]
    # Safe to broadcast: at most 25 rows, one per hour of the day plus null.
    hour_shares = F.broadcast(
        rows.groupBy("hour").agg((F.count("*") / global_totals[0]).alias("hour_share"))
    )
    large_accounts = F.broadcast(
        materialize(
            rows.groupBy(*ACCOUNT_KEY).count().where(F.col("count") > SMALL_GROUP)
        )
    )

    if row_filter:
        selected = row_filter(rows)
        history = rows.select(
            *ACCOUNT_KEY, *_NAMED_TRAITS, "level", F.lit(True).alias("counts")
        )
        combined = selected.withColumn("is_chosen", F.lit(True)).unionByName(
            history, allowMissingColumns=True
        )
    else:
        selected, combined = rows, rows.withColumns(
            {"is_chosen": F.lit(True), "counts": F.lit(True)}
        )
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, count // _ROWS_PER_TASK
    )
    small_df = _with_profiles_by_window(
        null_safe_join(combined, large_accounts, ACCOUNT_KEY, "left_anti"),
        num_partitions,
    )
    large_df = _with_profiles_by_join(
        *(
            null_safe_join(df, large_accounts, ACCOUNT_KEY, "left_semi")
            for df in (selected, rows)
        )
    )
    enriched = small_df.unionByName(large_df).join(hour_shares, "hour", "left")
    return enriched.select(
        *_account_features(),
        F.coalesce("hour_share", F.lit(1 / 24)).alias("hour_share"),
        _level_z_score(*global_totals).alias("overall_score"),
    )


def build_incremental_features(
    transactions: DataFrame, profiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return point-in-time `ACCOUNT_FEATURES` for every transaction, and the updated profiles (`HABITS` schema).

    Features use the account's rows up to and including the transaction. `profiles` holds the totals of all
    earlier batches and may also contain stale versions. The transactions are read several times but shuffled
    only once, by account and chunk; the windows of all three traits reuse that partitioning.
    """
    chunked = Series.of(transactions, ACCOUNT_KEY, _ARRIVAL).rows
    name_columns = {
        trait: F.when(F.col("trait") == trait, F.col("name")) for trait in _NAMED_TRAITS
    }
    initial_profiles = (
        _initial_chunk_profiles(chunked, profiles)
        .withColumns(name_columns)
        .drop("name")
    )
    rows = (
        _select_base_columns(chunked, CHUNK_COL)
        .drop("level")
        .unionByName(initial_profiles, allowMissingColumns=True)
    )
    spark = transactions.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, transactions.count() // _ROWS_PER_TASK
    )
    rows = rows.repartition(
        min(num_partitions, get_shuffle_partitions(spark)), *ACCOUNT_KEY, CHUNK_COL
    )
    # Use the hash as the leading sort key because numbers sort much faster than strings.
    rows = rows.withColumns(
        {"level": _amount_level(), "_hash": F.xxhash64(*ACCOUNT_KEY, CHUNK_COL)}
    )

    for trait in reversed(_TRAITS):
        is_named = trait in _NAMED_TRAITS
        # Initial profile rows have a null `row_id`, so they sort first.
        window = Window.partitionBy(
            "_hash", *ACCOUNT_KEY, CHUNK_COL, *[trait] * is_named
        ).orderBy(*_ARRIVAL)
        increments = {
            "rows": F.count("row_id"),
            **({} if is_named else _quantized_level_sums()),
        }
        columns = {f"closes_{trait}": F.lead("row_id").over(window).isNull()}
        for name, total in increments.items():
            initial_total = F.max(F.when(F.col("trait") == trait, F.col(name))).over(
                window
            )
            columns[f"{trait}_{name}"] = F.coalesce(
                initial_total, F.lit(0)
            ) + total.over(window)
        rows = rows.withColumns(columns)
    running_totals = materialize(
        rows.where(F.isnotnull("row_id")).drop("_hash", "level", "trait", *_TOTALS),
        compact=True,
    )

    dequantized = {
        "level": _amount_level(),
        "sum": F.col("account_sum").cast("double") / _STEPS_PER_LEVEL,
        "sum_of_squares": F.col("account_sum_of_squares").cast("double")
        / _STEPS_PER_LEVEL**2,
    }
    return running_totals.withColumns(dequantized).select(
        *_account_features()
    ), _final_profiles(running_totals)


def _initial_chunk_profiles(chunked: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the profiles as of the start of each chunk.

    Most accounts use their stored profiles unchanged. A chunked account, or one with a long history, could have
    too many for one task, so each of its chunks gets only those it uses, with the totals of earlier chunks added.
    """
    is_large = (F.col("trait") == "account") & (F.col("rows") > SMALL_GROUP)
    large_accounts = (
        profiles.where(is_large)
        .select(*ACCOUNT_KEY, F.lit(True).alias("is_large"))
        .distinct()
    )
    hot_rows = null_safe_join(
        chunked, F.broadcast(large_accounts), ACCOUNT_KEY, "left"
    ).where(F.isnotnull(CHUNK_COL) | F.col("is_large"))
    traits = F.inline(
        F.array(*(F.struct(*_profile_key_columns(trait)) for trait in _TRAITS))
    )
    trait_rows = hot_rows.select(
        *ACCOUNT_KEY, CHUNK_COL, _amount_level().alias("level"), *_hashed_name_columns()
    ).select("*", traits)
    increments = {"rows": F.count("*"), **_quantized_level_sums()}
    chunk_totals = materialize(
        trait_rows.withColumn(
            "level", F.when(F.col("trait") == "account", F.col("level"))
        )
        .groupBy(*HABIT_KEY, CHUNK_COL)
        .agg(*(total.alias(f"added_{name}") for name, total in increments.items()))
    )

    hot_accounts = F.broadcast(
        chunk_totals.select(*ACCOUNT_KEY)
        .union(large_accounts.select(*ACCOUNT_KEY))
        .distinct()
    )
    combined = chunk_totals.unionByName(
        null_safe_join(profiles, hot_accounts, ACCOUNT_KEY, "left_semi"),
        allowMissingColumns=True,
    )
    is_chunk_total = F.isnotnull("added_rows")
    zero = F.lit(0)
    preceding = (
        Window.partitionBy(*HABIT_KEY)
        .orderBy(is_chunk_total, CHUNK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        name: F.coalesce(F.max(name).over(preceding), zero)
        + F.coalesce(F.sum(f"added_{name}").over(preceding), zero)
        for name in _TOTALS
    }
    hot_profiles = (
        combined.withColumns(totals)
        .where(is_chunk_total)
        .select(*HABIT_KEY, *_TOTALS, CHUNK_COL)
    )
    candidates, _ = split_by_bloom_filter(profiles, chunked, ACCOUNT_KEY)
    return hot_profiles.unionByName(
        null_safe_join(candidates, hot_accounts, ACCOUNT_KEY, "left_anti"),
        allowMissingColumns=True,
    )


def _final_profiles(running_totals: DataFrame) -> DataFrame:
    """Return the totals from the last row of each profile. Only chunked accounts need aggregating across chunks."""

    def build_profile_struct(trait: str) -> Column:
        sums = [
            (F.col(f"account_{name}") if trait == "account" else F.lit(None)).alias(
                name
            )
            for name in _SUMS
        ]
        count = F.col(f"{trait}_rows").alias("rows")
        is_last = F.col(f"closes_{trait}").alias("closes")
        return F.struct(*_profile_key_columns(trait), count, *sums, is_last)

    last_rows = running_totals.select(
        *ACCOUNT_KEY, CHUNK_COL, F.inline(F.array(*map(build_profile_struct, _TRAITS)))
    ).where("closes")
    merged_chunks = (
        last_rows.where(F.isnotnull(CHUNK_COL))
        .groupBy(*HABIT_KEY)
        .agg(*(F.max(name).alias(name) for name in _TOTALS))
    )
    return (
        last_rows.where(F.isnull(CHUNK_COL))
        .select(*merged_chunks.columns)
        .union(merged_chunks)
    )


def _profile_key_columns(trait: str) -> list[Column]:
    name = F.col(trait) if trait in _NAMED_TRAITS else F.lit(None).cast("long")
    return [F.lit(trait).alias("trait"), name.alias("name")]


def _quantized_level_sums() -> dict[str, Column]:
    steps = (F.col("level") * _STEPS_PER_LEVEL).cast("long")
    return {
        name: F.sum(value.cast("decimal(18, 0)"))
        for name, value in zip(_SUMS, (steps, steps * steps))
    }


def _account_features() -> list[Column | str]:
    level = F.col("level").cast("double")
    count = F.col("account_rows")
    total = F.col("sum").cast("double")
    return [
        *(
            "row_id",
            "load_date",
            "transaction_id",
            "account_id",
            "amount",
            "kind",
            "hour",
        ),
        level.alias("level"),
        count,
        (level - total / count).alias("level_offset"),
        _level_z_score(count, total, F.col("sum_of_squares")).alias("level_score"),
        F.nvl2("merchant", 1 / F.col("merchant_rows"), F.lit(0.0)).alias(
            "merchant_rarity"
        ),
        F.nvl2("location", 1 - F.col("location_rows") / count, F.lit(0.0)).alias(
            "location_rarity"
        ),
    ]


def _select_base_columns(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    return with_parsed_times(transactions).select(
        "row_id",
        "load_date",
        "transaction_id",
        "account_id",
        "amount",
        F.lower(F.trim("transaction_type")).alias("kind"),
        F.hour("txn_time").alias("hour"),
        _amount_level().alias("level"),
        *_hashed_name_columns(),
        *extra_columns,
    )


def _amount_level() -> Column:
    """Return ln(1 + |amount|) as a decimal, so that sums are order-independent and features are deterministic."""
    return F.log1p(F.abs("amount")).cast("decimal(8, 4)")


def _hashed_name_columns() -> list[Column]:
    return [
        _hash_name("merchant").alias("merchant"),
        _hash_name("txn_location").alias("location"),
    ]


def _hash_name(name: str) -> Column:
    """Hash the exact text of a name column into a compact key, preserving nulls."""
    return F.when(F.isnotnull(name), F.xxhash64(name))


def _with_profiles_by_window(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Return the `is_chosen` rows with their account's totals over the rows flagged `counts`, in a single shuffle."""
    # Use the hash as the leading sort key because numbers sort much faster than strings.
    rows = rows.repartition(num_partitions, *ACCOUNT_KEY).withColumn(
        "_hash", F.xxhash64(*ACCOUNT_KEY)
    )
    for trait in _NAMED_TRAITS:
        rows = rows.withColumn(
            f"{trait}_rows",
            F.count("counts").over(Window.partitionBy("_hash", *ACCOUNT_KEY, trait)),
        )
    level = F.when(F.col("counts"), F.col("level"))
    account_window = Window.partitionBy("_hash", *ACCOUNT_KEY)
    totals = {
        "account_rows": F.count("counts"),
        "sum": F.sum(level),
        "sum_of_squares": F.sum(level * level),
    }
    rows = rows.withColumns(
        {name: total.over(account_window) for name, total in totals.items()}
    )
    return rows.where("is_chosen").drop("_hash", "is_chosen", "counts")


def _with_profiles_by_join(selected: DataFrame, rows: DataFrame) -> DataFrame:
    """Join the totals over all `rows` onto `selected`, for accounts that are too large for one task."""
    merchant_counts = rows.groupBy("account_id", "merchant").agg(
        F.count("*").alias("merchant_rows")
    )
    enriched = join_groups(
        selected, merchant_counts, ["account_id", "merchant"], "merchant_rows"
    )
    return join_groups(
        enriched, _aggregate_profiles(rows), ["account_id", "location"], "location_rows"
    )


def _aggregate_profiles(rows: DataFrame) -> DataFrame:
    """Count rows per account and location, including the account totals to avoid another row-level join."""
    by_location = rows.groupBy("account_id", "location").agg(
        F.count("*").alias("location_rows"), *_level_sums()
    )
    by_account = by_location.groupBy("account_id").agg(
        F.sum("location_rows").alias("account_rows"),
        *(F.sum(name).alias(name) for name in ("sum", "sum_of_squares")),
    )
    return materialize(
        join_groups(
            by_location.drop("sum", "sum_of_squares"),
            by_account,
            ACCOUNT_KEY,
            "account_rows",
        )
    )


def _level_sums() -> list[Column]:
    level = F.col("level")
    return [F.sum(level).alias("sum"), F.sum(level * level).alias("sum_of_squares")]


def _level_z_score(count: Column, total: Column, sum_of_squares: Column) -> Column:
    mean = total.cast("double") / count
    variance = (sum_of_squares - mean * total + PRIOR_ROWS) / (count + PRIOR_ROWS)
    return (F.col("level") - mean) / F.sqrt(variance)
