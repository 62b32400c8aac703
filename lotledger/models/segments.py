"""Cluster blocks into neighbourhood segments."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from lotledger.domain import BLOCK_KEY
from lotledger.session import checkpointed, run_concurrently

PROFILE_FEATURES = ["n_lots", "mean_log_total", "home_share", "rural_share"]
# k-means can converge to a poor local optimum, so keep the best of several restarts.
_KMEANS_RESTARTS = 4


def block_profiles(lots: DataFrame) -> DataFrame:
    """Compute each block's lot count, mean log assessment, and residential and rural shares."""

    def compute_share(column: str, code: str) -> Column:
        return count_if(col(column) == code) / count("*")

    return lots.groupBy(*BLOCK_KEY).agg(
        count("*").alias("n_lots"),
        avg(log("assessed_total")).alias("mean_log_total"),
        compute_share("use_code", "H").alias("home_share"),
        compute_share("location_code", "R").alias("rural_share"),
    )


def segment_blocks(profiles: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Assign each block a ``segment`` by running k-means on the standardised profiles."""
    profiles = checkpointed(profiles)
    features = [log("n_lots"), *map(col, PROFILE_FEATURES[1:])]
    n_distinct, *moments = profiles.agg(
        count_distinct(*PROFILE_FEATURES),
        *[struct(avg(f), stddev_pop(f)) for f in features]
    ).first()
    k = min(n_segments, n_distinct)
    if k < 2:
        return profiles.withColumn("segment", lit(0))
    scaled_features = [
        (f - mean) / (stddev or 1.0) for f, (mean, stddev) in zip(features, moments)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    estimators = [
        KMeans(k=k, seed=seed + n, predictionCol="segment")
        for n in range(_KMEANS_RESTARTS)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *[partial(kmeans.fit, features_df) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the block count and mean profile features for each segment."""
    return segmented.groupBy("segment").agg(
        count("*").alias("n_blocks"),
        *[avg(name).alias(name) for name in PROFILE_FEATURES]
    )
