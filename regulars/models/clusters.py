"""Customer segmentation by k-means on recency, frequency and share of promotional orders."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.money import is_finite
from regulars.functions.weeks import Weeks
from regulars.sources.scratch import materialize

SEEDS = (7, 8, 9)


def cluster_customers(orders: DataFrame, weeks: Weeks, num_clusters: int) -> DataFrame:
    """Assign a `cluster_id` to each customer active in `weeks`; cluster 0 ordered most recently."""
    has_promo = is_finite("promo_value") & (F.col("promo_value") > 0)
    customers = materialize(
        orders.filter(weeks.hold("booked_on"))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(weeks.next_monday), F.max("booked_on")).alias(
                "recency_days"
            ),
            F.count("*").alias("orders"),
            (F.count_if(has_promo) / F.count("*")).alias("promo_share"),
        )
    )
    features = _standardise(
        customers, [F.log("recency_days"), F.log("orders"), F.col("promo_share")]
    )
    distances = F.array(
        *[
            sum((x - c) * (x - c) for x, c in zip(features, centroid, strict=True))
            for centroid in _fit_centroids(customers, features, num_clusters)
        ]
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return customers.withColumn("cluster_id", nearest.cast("int"))


def _standardise(rows: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to mean 0 and variance 1 over `rows`. Constant features become 0."""
    stats = [F.struct(F.avg(f), F.stddev_pop(f), F.min(f) < F.max(f)) for f in features]
    return [
        (feature - mean) / stddev if varies else F.lit(0.0)
        for feature, (mean, stddev, varies) in zip(
            features, rows.agg(*stats).first(), strict=True
        )
    ]


def _fit_centroids(
    customers: DataFrame, features: list[Column], num_clusters: int
) -> list[list[float]]:
    """Fit k-means once per seed and return the sorted centroids of the lowest-cost model.

    Trains on distinct feature vectors weighted by count, which are far fewer than customers.
    """
    points = materialize(customers.groupBy(F.array(*features).alias("point")).count())
    if points.count() < 2:
        return [[0.0] * len(features)]
    points = points.withColumn("features", array_to_vector("point"))
    kmeans = KMeans(k=num_clusters, weightCol="count", maxIter=100, tol=0.02)
    models = [kmeans.setSeed(seed).fit(points) for seed in SEEDS]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
