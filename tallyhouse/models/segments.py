"""K-means customer segmentation by order frequency and recency."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.reports.orders import filter_with_customer_and_date
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize

NUM_SEGMENTS = 4

# A single k-means run can waste a cluster on one outlier, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3, 4)
# A run converges when no center moves by more than this many standard deviations.
_TOLERANCE = 0.005
_MAX_ITERATIONS = 100


def _standardize(value: Column, mean: float | None, stddev: float | None) -> Column:
    return (value - mean) / stddev if stddev else F.lit(0.0)


def _fit_cluster_centers(points: DataFrame, n_segments: int) -> list[list[float]]:
    """Cluster the distinct ``point`` values, weighted by ``customers``, and return the centers."""
    first_points = points.take(n_segments + 1)
    if len(first_points) <= n_segments:
        return [row.point for row in first_points]
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    kmeans_params = {
        "k": n_segments,
        "weightCol": "customers",
        "tol": _TOLERANCE,
        "maxIter": _MAX_ITERATIONS,
    }
    fit_tasks = [
        partial(KMeans(seed=seed, **kmeans_params).fit, vectors) for seed in _SEEDS
    ]
    best_model = min(
        run_concurrently(points.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return [center.tolist() for center in best_model.clusterCenters()]


def _assign_segment(
    frequency: Column, recency: Column, centers: Sequence[Sequence[float]]
) -> Column:
    """Return the index of the nearest center, with centers ordered from most to least engaged."""
    distances = F.array(
        *(
            F.hypot(frequency - x, recency - y)
            for x, y in sorted(centers, key=sum, reverse=True)
        )
    )
    return (
        (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        if centers
        else F.lit(0)
    )


def segment_customers(orders: DataFrame, n_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each customer's distinct order count, recency in days relative to the latest order overall, and segment.

    Both features, log order count and recency, are standardized across customers.
    Segment 0 has the highest combined frequency and recency score.
    """
    customer_stats = materialize(
        filter_with_customer_and_date(orders)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.unix_date(F.max("order_date")).alias("last_day"),
        ),
        "customer-histories",
    )
    log_orders = F.log("order_count")
    last_day = F.col("last_day")
    global_stats = customer_stats.agg(
        F.max(last_day).alias("last_day"),
        F.struct(F.avg(log_orders), F.stddev_pop(log_orders)).alias("frequency"),
        F.struct(F.avg(last_day), F.stddev_pop(last_day)).alias("recency"),
    ).first()
    features = _standardize(log_orders, *global_stats.frequency), _standardize(
        last_day, *global_stats.recency
    )

    # Aggregate customers with identical features into one weighted point so that k-means iterates over fewer rows.
    points = customer_stats.groupBy(F.array(*features).alias("point")).agg(
        F.count("*").alias("customers")
    )
    centers = _fit_cluster_centers(materialize(points, "customer-points"), n_segments)
    return customer_stats.select(
        "customer_id",
        "order_count",
        (F.lit(global_stats.last_day).cast("int") - last_day).alias("recency_days"),
        _assign_segment(*features, centers).alias("segment"),
    )
