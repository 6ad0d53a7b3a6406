"""Cluster devices into segments by their distribution of actions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.session import cached, reliable_checkpoint
from topicflow.sources.tables import select_distinct_events, read_table

ACTIONS = ("view", "expose", "click", "reply", "share", "pay")
SEGMENTS = 5
MIN_EVENTS = 10
_MAX_FIT_ATTEMPTS = 5


def compute_action_shares(events: DataFrame) -> DataFrame:
    """Compute the event count and share of each action type for devices with at least ``MIN_EVENTS`` actions."""
    actions = select_distinct_events(
        events.filter(f"clt != '' AND act IN {ACTIONS}"), "clt", "act"
    )
    shares = (
        F.expr(f"count_if(act = '{action}') / count(*) AS {action}")
        for action in ACTIONS
    )
    return (
        actions.groupBy("clt")
        .agg(F.expr("count(*) AS n_events"), *shares)
        .filter(f"n_events >= {MIN_EVENTS}")
    )


def _fit_kmeans(features: DataFrame) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster is empty."""
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(k=SEGMENTS, seed=seed, predictionCol="segment", tol=1e-3).fit(
            features
        )
        if all(model.summary.clusterSizes):
            break
    return model


def segment_devices(action_shares: DataFrame) -> DataFrame:
    """Assign each device a ``segment`` and compute its Euclidean ``distance`` to the segment centroid."""
    action_shares = reliable_checkpoint(action_shares)
    if len(action_shares.select(*ACTIONS).distinct().take(2)) < 2:
        return action_shares.selectExpr(
            "clt", "n_events", "0 AS segment", "0D AS distance"
        )
    with cached(
        action_shares.withColumn("features", array_to_vector(F.array(*ACTIONS)))
    ) as features:
        segmented = _fit_kmeans(features).transform(features)
    centroids = segmented.groupBy("segment").agg(
        *(F.avg(action).alias(f"mean_{action}") for action in ACTIONS)
    )
    squared_distance = " + ".join(
        f"pow({action} - mean_{action}, 2)" for action in ACTIONS
    )
    # There is one centroid per segment, so at most five rows are broadcast.
    with_centroids = segmented.join(F.broadcast(centroids), "segment")
    return with_centroids.selectExpr(
        "clt", "n_events", "segment", f"sqrt({squared_distance}) AS distance"
    )


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices with at least ten actions into five segments by their shares of the six action types."""
    return segment_devices(
        compute_action_shares(read_table(spark, data_dir, "track_events"))
    )
