"""Graph analysis of accounts connected by shared merchants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.components import connected_components
from ledgersift.operators.joins import join_groups
from ledgersift.transactions.cleaning import with_valid_times
from ledgersift.transactions.detector import ACCOUNT_KEY, SAMPLE_DETECTOR, Detector
from ledgersift.workspace import materialize, release

# An account or merchant with more edges than this has them sharded across multiple tasks.
LINKS_PER_SHARD = 10_000

# Maximum number of highest-degree merchants treated as hubs, whose risk reaches their accounts by broadcast join.
MAX_HUBS = 1_000_000


def find_anomaly_rings(
    transactions: DataFrame, detector: Detector = SAMPLE_DETECTOR
) -> DataFrame:
    """Find connected components of accounts linked by anomalies at the same merchant on the same day.

    A ring's ID is its smallest account ID. Linking each account to the smallest account ID for that
    merchant and day yields the same components as linking all pairs.
    """
    anomalies = detector.detect(transactions).select(
        "account_id", "merchant", "txn_time"
    )
    account_merchant_days = materialize(
        with_valid_times(anomalies.dropna())
        .select("account_id", "merchant", F.col("txn_time").cast("date").alias("day"))
        .distinct()
    )
    merchant_days = account_merchant_days.groupBy("merchant", "day").agg(
        F.min("account_id").alias("hub"), F.count("*").alias("size")
    )
    members = connected_components(
        join_groups(account_merchant_days, merchant_days, ["merchant", "day"], "size"),
        "account_id",
        "hub",
    )
    members = members.withColumnsRenamed({"node": "account_id", "component": "ring_id"})
    ring_sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return join_groups(members, ring_sizes, ["ring_id"], "ring_size")


def propagate_risk(
    transactions: DataFrame,
    num_iterations: int = 10,
    self_weight: float = 0.5,
    detector: Detector = SAMPLE_DETECTOR,
    links_per_shard: int = LINKS_PER_SHARD,
    max_hubs: int = MAX_HUBS,
) -> DataFrame:
    """Return each account's anomaly rate and its `risk` after propagating those rates through shared merchants.

    Each iteration sets a merchant's risk to the mean over its accounts, then an account's risk to a weighted
    average of its merchants' mean risk and its own rate. An account with no merchants keeps its own rate.
    Edges are stored as adjacency lists, so an iteration shuffles a few rows per node instead of one per edge.
    """
    account_transactions = transactions.where(F.col("account_id").isNotNull())
    pair_counts = materialize(
        detector.flag(account_transactions)
        .groupBy("account_id", "merchant")
        .agg(F.count("*").alias("rows"), F.count_if("is_anomaly").alias("anomalies"))
    )
    pairs = pair_counts.select("account_id", "merchant").where(
        F.col("merchant").isNotNull()
    )
    anomaly_rate = (F.sum("anomalies") / F.sum("rows")).alias("own_rate")
    accounts = _build_nodes(
        pair_counts, "account_id", "account", links_per_shard, anomaly_rate
    )
    merchants = _build_nodes(pairs, "merchant", "shop", links_per_shard)
    is_hub = F.col("shop_links") > _compute_hub_degree_threshold(merchants, max_hubs)
    # Give hubs odd node IDs so they can be identified from the ID alone.
    merchants = merchants.withColumn("shop", 2 * F.col("shop") + is_hub.cast("long"))
    edges = join_groups(
        join_groups(pairs, merchants, ["merchant"], "shop_links"),
        accounts,
        ACCOUNT_KEY,
        "account_links",
    )
    account_adjacency = _build_adjacency_lists(
        edges, "account", "shop", "account_shards", "own_rate"
    )
    non_hub_adjacency = (
        None
        if merchants.where(~is_hub).isEmpty()
        else _build_adjacency_lists(edges.where(~is_hub), "shop", "account")
    )

    weighted_risk = self_weight * F.max("own_rate") + (1 - self_weight) * F.avg("risk")
    account_risk = accounts.where(F.col("account_shards") > 0).withColumn(
        "risk", F.col("own_rate")
    )
    materialized = []
    for _ in range(num_iterations):
        messages_to_merchants = _send_risk_messages(
            account_adjacency, account_risk, "account", "shop"
        )
        merchant_risk = materialize(
            messages_to_merchants.groupBy("shop").agg(F.avg("risk").alias("risk"))
        )
        release(*materialized)
        materialized = [merchant_risk]
        hub_risk = F.broadcast(merchant_risk.where(F.col("shop") % 2 == 1))
        messages_to_accounts = account_adjacency.withColumn(
            "shop", F.explode("targets")
        ).join(hub_risk, "shop", "left")
        if non_hub_adjacency is not None:
            non_hub_risk = merchant_risk.join(merchants.where(~is_hub), "shop")
            messages_to_accounts = messages_to_accounts.unionByName(
                _send_risk_messages(non_hub_adjacency, non_hub_risk, "shop", "account"),
                allowMissingColumns=True,
            )
        account_risk = messages_to_accounts.groupBy("account").agg(
            F.max("account_shards").alias("account_shards"), weighted_risk.alias("risk")
        )
    return accounts.join(
        account_risk.select("account", "risk"), "account", "left"
    ).select("account_id", "own_rate", F.coalesce("risk", "own_rate").alias("risk"))


def _build_nodes(
    pairs: DataFrame,
    key: str,
    node_type: str,
    links_per_shard: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Build one node per `key` value, with a numeric ID, its degree and its shard count.

    The IDs are materialized immediately so that a task retry cannot change them.
    """
    degree = F.count("merchant")
    nodes = pairs.groupBy(key).agg(
        degree.alias(f"{node_type}_links"),
        F.ceil(degree / links_per_shard).alias(f"{node_type}_shards"),
        *extra_aggs,
    )
    return materialize(nodes.withColumn(node_type, F.monotonically_increasing_id()))


def _compute_hub_degree_threshold(merchants: DataFrame, max_hubs: int) -> int:
    """Return the smallest degree that at most `max_hubs` merchants exceed."""
    # Safe to collect: n edges yield fewer than sqrt(2n) distinct degrees.
    for degree, count in sorted(
        merchants.groupBy("shop_links").count().collect(), reverse=True
    ):
        max_hubs -= count
        if max_hubs < 0:
            return degree
    return 0


def _build_adjacency_lists(
    edges: DataFrame, source: str, target: str, *extra_cols: str
) -> DataFrame:
    """Collect the sorted `targets` list for each `source` node and shard."""
    shard = F.pmod(F.xxhash64(target), F.col(f"{source}_shards")).alias("shard")
    return materialize(
        edges.groupBy(source, shard, *extra_cols).agg(
            F.sort_array(F.collect_list(target)).alias("targets")
        )
    )


def _send_risk_messages(
    adjacency: DataFrame, node_risk: DataFrame, source: str, target: str
) -> DataFrame:
    """Send each `source` node's `risk` to its targets, replicating it once per shard for the join."""
    num_shards = F.col(f"{source}_shards")
    replicated = node_risk.select(
        source, "risk", F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard")
    )
    return adjacency.join(replicated, [source, "shard"]).select(
        F.explode("targets").alias(target), "risk"
    )
