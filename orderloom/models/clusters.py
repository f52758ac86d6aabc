"""Segment customers using k-means clustering rather than fixed thresholds."""

from datetime import date
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import money_as_double
from orderloom.models.regression import COEFFICIENT_DECIMALS
from orderloom.plans.facts import compute_buyer_rfm
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_table
from orderloom.sources.workspace import materialize, materialize_with_metrics

RFM_COLUMNS = ("recency_days", "orders", "booked")

POINTS_PER_TASK = 250_000


def customer_clusters(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    clusters: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster buyers with k-means on recency, order count and booked value (RFM).

    Features are log-transformed and standardised so that none dominates. Clusters are numbered
    from 0 by ascending booked value, so labels keep their meaning across runs.
    """
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    buyers = materialize(
        compute_buyer_rfm(read_table(spark, data, "order_headers"), as_of)
    )
    features = _standardise(buyers, log_features)
    squared_distances = [
        sum(
            (feature - coord) * (feature - coord)
            for feature, coord in zip(features, centroid)
        )
        for centroid in _fit_centroids(buyers, features, clusters, seed)
    ]
    nearest_cluster = F.array_position("distances", F.array_min("distances")) - 1
    labelled = buyers.withColumn("distances", F.array(*squared_distances)).withColumn(
        "cluster", nearest_cluster
    )
    return money_as_double(labelled.drop("distances"))


def _standardise(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance; constant features become 0."""

    def compute_stats(feature: Column) -> Column:
        stats = F.array(F.avg(feature), F.stddev_pop(feature))
        return F.transform(stats, lambda stat: F.round(stat, COEFFICIENT_DECIMALS))

    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(
            features, df.agg(*map(compute_stats, features)).first()
        )
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], clusters: int, seed: int
) -> list[list[float]]:
    """Fit k-means and return the centroids sorted by their last coordinate.

    Trains on all distinct points, weighted by buyer count. Points are partitioned and sorted by
    value, so the seeded initialisation does not depend on input partitioning or row order.
    """
    point_counts = df.groupBy(F.array(*features).alias("point")).count()
    points, metrics = materialize_with_metrics(point_counts, points=F.count("*"))
    if metrics["points"] <= 1:
        return [[0.0] * len(features)]
    repartitioned = points.repartition(
        ceil(metrics["points"] / POINTS_PER_TASK), "point"
    )
    model = KMeans(k=clusters, seed=seed, weightCol="count", maxIter=50, tol=1e-2).fit(
        repartitioned.sortWithinPartitions("point").withColumn(
            "features", array_to_vector(F.col("point"))
        )
    )
    centroids = [
        centroid.round(COEFFICIENT_DECIMALS).tolist()
        for centroid in model.clusterCenters()
    ]
    return sorted(centroids, key=lambda centroid: centroid[::-1])
