"""Cluster holders by reporting frequency, number of securities shorted and position size."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    get,
    lit,
    log,
    stddev_pop,
    when,
)

from shortbook.operators.numbering import add_group_row_numbers
from shortbook.operators.positions import PANEL_KEY, is_position_open
from shortbook.scratch import materialize

PROFILE_FEATURES = ("observation_count", "isin_count", "median_position")
SEEDS = range(1, 21)


def build_holder_profiles(observations: DataFrame) -> DataFrame:
    """Compute each holder's open observation count, distinct security count and exact median position.

    The median uses a distributed sort, so no single task has to hold all of a holder's positions.
    """
    open_positions = observations.filter(is_position_open()).select(
        *PANEL_KEY, "position"
    )
    ranked = add_group_row_numbers(
        open_positions, "holder", ["position", "isin", "date"]
    )
    is_median_row = F.abs(2 * col("place") + 1 - col("group_size")) <= 1
    return ranked.groupBy("holder").agg(
        count("*").alias("observation_count"),
        count_distinct("isin").alias("isin_count"),
        avg(when(is_median_row, col("position"))).alias("median_position"),
    )


def _log_standardize(profiles: DataFrame, feature_col: str) -> Column:
    """Log-transform a feature and scale it to zero mean and unit variance. Return 0 if the feature is constant."""
    log_value = F.round(log(feature_col), 9)
    mean, stddev, has_variance = profiles.agg(
        avg(log_value), stddev_pop(log_value), F.min(log_value) < F.max(log_value)
    ).first()
    return (log_value - mean) / stddev if has_variance else lit(0.0)


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit weighted k-means to convergence, retrying with the next seed if any cluster is empty."""
    kmeans = KMeans(
        featuresCol="point",
        weightCol="count",
        k=num_clusters,
        maxIter=2**31 - 1,
        tol=1e-3,
    )
    for seed in SEEDS:
        model = kmeans.setSeed(seed).fit(points)
        if len(model.clusterCenters()) == num_clusters and all(
            model.summary.clusterSizes
        ):
            return model
    raise RuntimeError(
        f"none of {len(SEEDS)} starts of k-means filled all {num_clusters} clusters"
    )


def cluster_holder_styles(observations: DataFrame, max_clusters: int = 4) -> DataFrame:
    """Return each holder's profile with its `cluster`. Clusters are numbered from least to most active."""
    profiles = materialize(build_holder_profiles(observations), "profiles")
    features_df = profiles.withColumn(
        "point",
        array(*(_log_standardize(profiles, feature) for feature in PROFILE_FEATURES)),
    )
    points = materialize(
        features_df.groupBy("point").count().orderBy("point"), "points"
    )
    num_clusters = min(max_clusters, points.count())
    if num_clusters < 2:
        return profiles.withColumn("cluster", lit(0))

    vector_cols = {"point": array_to_vector(col("point"))}
    model = _fit_kmeans(points.withColumns(vector_cols), num_clusters)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(features_df.withColumns(vector_cols))
    return predictions.select(
        *profiles.columns, get(cluster_ranks, "prediction").alias("cluster")
    )
