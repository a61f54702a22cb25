"""User segmentation based on page view behavior."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, log1p, transform

from shopwarden.operators.events import (
    PAGE_TYPES,
    filter_real_users,
    deduplicate_by_key,
)
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.scratch import materialize_with_metrics


def segment_users(logs: DataFrame, num_segments: int = 5, seed: int = 42) -> DataFrame:
    """Return each user's `events` count and k-means `segment`, based on views per page type.

    View counts are log-scaled so that a few very active accounts don't dominate the clusters.
    Most users share a feature vector, so k-means is fit on distinct vectors weighted by user count.
    """
    views = array(*(count_if(col("log_type") == page) for page in PAGE_TYPES))
    users, metrics = materialize_with_metrics(
        deduplicate_by_key(filter_real_users(logs), "log_id", "user_id", "log_type")
        .groupBy("user_id")
        .agg(F.count("*").alias("events"), views.alias("views"))
    )
    if metrics["rows"] == 0:
        return users.select("user_id", "events", lit(0).alias("segment"))
    features = array_to_vector(transform("views", lambda count: log1p(count)))
    training_df = users.groupBy("views").count().withColumn("features", features)
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=0.005,
    )
    predictions = k_means.fit(training_df).transform(
        users.withColumn("features", features)
    )
    return predictions.select("user_id", "events", "segment")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all signed-in users into five segments."""
    return segment_users(read_dataset(spark, data_dir, "behavior_logs"))
