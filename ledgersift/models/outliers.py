"""Unsupervised multivariate outlier scoring for transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A location the account never uses adds as much to the score as an amount with a z-score of 2.
LOCATION_WEIGHT = 2.0


def with_outlier_score(features_df: DataFrame) -> DataFrame:
    """Add an `outlier_score` to the output of `build_behaviour_features`; higher is more anomalous.

    The score is on a negative log-likelihood scale. It sums terms for the amount under per-account and
    global log-normal fits, the hour under the global hour histogram, and the rarity of the merchant and
    the location for the account.
    """
    score = (
        (F.col("level_score") ** 2 + F.col("overall_score") ** 2) / 2
        - F.log("hour_share")
        + F.col("merchant_rarity")
        + LOCATION_WEIGHT * F.col("location_rarity")
    )
    return features_df.withColumn("outlier_score", score)
