"""Clustering answerers by behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.operators.pairs import folded_pairs, is_self_answer
from answerpace.operators.rows import COPIES
from answerpace.operators.totals import count_where, log_seconds
from answerpace.plans.models.features import feature_vector
from answerpace.registry import job
from answerpace.sources.scratch import materialize_with_metrics
from answerpace.sources.tables import read_table

# A feature with a standard deviation below this is constant up to rounding error.
_CONSTANT_FEATURE_THRESHOLD = 1e-9


def cluster_users(
    posts: DataFrame, num_clusters: int = 5, min_answers: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster users with at least ``min_answers`` pairs by k-means on unit-variance features."""
    pairs = folded_pairs(posts, asker_id="owner_user_id")
    count = F.sum(COPIES)
    features = {
        "log_count": F.log(count),
        "log_speed": F.sum(log_seconds() * F.col(COPIES)) / count,
        "self_share": count_where(pairs, is_self_answer()) / count,
    }
    user_features = pairs.groupBy("user_id").agg(
        count.alias("answer_count"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    eligible_users, stddevs = materialize_with_metrics(
        user_features.filter(F.col("answer_count") >= min_answers).drop("answer_count"),
        **{name: F.stddev_pop(name) for name in features},
    )
    scaled_features = {
        name: F.col(name) / stddev
        for name, stddev in stddevs.items()
        if stddev is not None and stddev > _CONSTANT_FEATURE_THRESHOLD
    }
    if not scaled_features:
        return eligible_users.withColumn("cluster", F.lit(0))
    examples = eligible_users.select("*", feature_vector(scaled_features))
    model = KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster").fit(
        examples
    )
    return model.transform(examples).drop("features")


@job
def cluster_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regular answerers into five clusters by volume, speed and self-answer rate."""
    return cluster_users(read_table(spark, data_dir, "posts"))
