"""Behavioural account segmentation, which provides peer groups for accounts with little history."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.moments import Moments
from ledgersift.workspace import materialize

SEGMENT_FEATURES = ("log_count", "log_mean", "log_spread")

# Accounts are binned on a grid with this many cells per standard deviation. The number of occupied cells
# depends on the feature spread, not the account count, so a fixed partition count suits any data size.
_CELLS_PER_STDDEV = 32
_CELL_PARTITIONS = 4
# A feature with a smaller standard deviation is constant apart from floating-point noise.
_MIN_STDDEV = 1e-12


def segment_accounts(
    transactions_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each account's `SEGMENT_FEATURES` and k-means `segment`, numbered from least to most active.

    The features are the log of the row count, and the mean and population standard deviation of
    ln(1 + |amount|). Each is standardized over all accounts before clustering.
    """
    moments = Moments.named("level")
    accounts_df = materialize(
        transactions_df.groupBy("account_id")
        .agg(*Moments.of(F.log1p(F.abs("amount"))).aliased("level"))
        .select(
            "account_id",
            F.log(moments.count).alias("log_count"),
            moments.mean.alias("log_mean"),
            moments.deviation(population=True).alias("log_spread"),
        )
    )
    feature_stats = accounts_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in SEGMENT_FEATURES)
    ).first()
    features = [
        _standardize(name, *stats)
        for name, stats in zip(SEGMENT_FEATURES, feature_stats)
    ]
    centroids = _fit_centroids(
        accounts_df.select(F.array(*features).alias("point")), num_segments, seed
    )

    distances = F.array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest_index = (
        F.array_position(distances, F.array_min(distances)) - 1
        if centroids
        else F.lit(0)
    )
    return accounts_df.withColumn("segment", nearest_index.cast("int"))


def _standardize(name: str, mean: float | None, stddev: float | None) -> Column:
    if stddev is None or stddev < _MIN_STDDEV:
        return F.lit(0.0)
    return F.round((F.col(name) - mean) / stddev, 9)


def _fit_centroids(
    points_df: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Return sorted centroids. Each grid cell is represented by its smallest point, weighted by account count."""
    cell = F.transform("point", lambda value: F.floor(value * _CELLS_PER_STDDEV))
    cells_df = points_df.groupBy(cell).agg(
        F.min("point").alias("point"), F.count("*").alias("accounts")
    )
    # K-means initialization samples per partition, so fixed partitioning and ordering make it reproducible.
    partitioned_df = (
        cells_df.repartition(_CELL_PARTITIONS, "point")
        .sortWithinPartitions("point")
        .persist()
    )
    try:
        cell_points = [
            tuple(row.point) for row in partitioned_df.take(num_segments + 1)
        ]
        if len(cell_points) <= num_segments:
            # Too few cells to cluster: fill any remaining centroids with other points from the same cells.
            extra_points = [
                tuple(row.point)
                for row in points_df.distinct().orderBy("point").take(num_segments)
            ]
            return sorted(
                map(
                    list, list(dict.fromkeys(cell_points + extra_points))[:num_segments]
                )
            )
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="accounts",
            initSteps=5,
            maxIter=200,
            tol=1e-3,
        )
        model = kmeans.fit(
            partitioned_df.select(
                array_to_vector("point").alias("features"), "accounts"
            )
        )
        return sorted(centroid.tolist() for centroid in model.clusterCenters())
    finally:
        partitioned_df.unpersist()
