"""K-means segmentation of visitors by sessions, pageviews, transactions and revenue."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    log1p,
    sequence,
)

from cartwheel.functions.aggregates import total
from cartwheel.plans.web.sessions import REVENUE, TRANSACTIONS, VISITOR
from cartwheel.sources.workspace import materialize, materialize_with_metrics

MICROS_PER_UNIT = 1_000_000

# k-means can converge to a poor local optimum or leave a cluster empty, so it is run with several seeds.
_GOOD_STARTS, _MAX_STARTS = 2, 10


def segment_visitors(sessions: DataFrame, num_segments: int) -> DataFrame:
    """Return each visitor's totals and k-means segment, numbered from least to most active.

    Features are log-transformed so that an outlier such as a bot does not get its own segment. Most
    visitors share the same few totals, so the model is fitted on distinct points weighted by count.
    """
    visitors = materialize(
        sessions.groupBy(VISITOR).agg(
            count("*").alias("sessions"),
            total("totals.pageviews").alias("pageviews"),
            total(TRANSACTIONS).alias("transactions"),
            total(REVENUE).alias("revenue"),
        )
    )
    point_counts = visitors.groupBy(_build_log_features().alias("point")).count()
    points, metrics = materialize_with_metrics(
        point_counts, points=count("*"), visitors=F.sum("count")
    )
    if metrics["points"] < 2:
        return visitors.withColumn("segment", lit(0))

    # Spark ignores weights when initializing centroids, so replicate high-weight points and split
    # their weight across the replicas. This at most doubles the number of points.
    num_replicas = ceil(col("count") * (metrics["points"] / metrics["visitors"]))
    weighted_points = points.select(
        array_to_vector("point").alias("features"),
        (col("count") / num_replicas).alias("weight"),
        explode(sequence(lit(1), num_replicas)),
    )
    model = _best_fit(weighted_points, min(num_segments, metrics["points"]))
    clusters_by_activity = sorted(
        range(model.getK()), key=lambda cluster: model.clusterCenters()[cluster].sum()
    )
    segment = array_position(lit(clusters_by_activity), col("prediction")) - 1
    clustered = model.transform(
        visitors.withColumn("features", array_to_vector(_build_log_features()))
    )
    return clustered.select(*visitors.columns, segment.cast("int").alias("segment"))


def _build_log_features() -> Column:
    features = [
        col("sessions"),
        col("pageviews"),
        col("transactions"),
        col("revenue") / MICROS_PER_UNIT,
    ]
    return array(*(log1p(greatest(feature, lit(0))) for feature in features))


def _best_fit(points: DataFrame, num_segments: int) -> KMeansModel:
    valid_models = []
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=num_segments, seed=seed, weightCol="weight", initSteps=2 + seed, tol=0.01
        ).fit(points)
        if all(model.summary.clusterSizes):
            valid_models.append(model)
        if len(valid_models) == _GOOD_STARTS:
            break
    if not valid_models:
        raise RuntimeError(f"no start of k-means filled all {num_segments} segments")
    return min(valid_models, key=lambda model: model.summary.trainingCost)
