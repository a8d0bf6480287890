"""Similarity search and clustering of titles by vote distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    expr,
    lit,
    transform,
    zip_with,
)

from snapshotlake.analytics.votes import get_latest_votes
from snapshotlake.functions.columns import l2_norm
from snapshotlake.operators.neighbors import nearest_neighbors
from snapshotlake.schemas import VOTE_COLUMNS
from snapshotlake.sources.scratch import materialize, store

_DIMENSIONS = range(len(VOTE_COLUMNS))


def build_vote_profiles(scores: DataFrame, min_votes: int = 100) -> DataFrame:
    """Return titles with at least ``min_votes``, and their vote share per bucket as ``profile``."""
    shares_sql = ", ".join(f"{name} / votes" for name in VOTE_COLUMNS)
    eligible_df = get_latest_votes(scores).where(f"votes >= {max(min_votes, 1)}")
    return materialize(
        eligible_df.selectExpr("anime_id", "votes", f"array({shares_sql}) AS profile")
    )


def find_nearest_neighbors(
    profiles: DataFrame, count: int = 5, tolerance: float = 0
) -> DataFrame:
    """Find each title's ``count`` nearest neighbors by profile. The search is exact by default."""
    points_df = profiles.selectExpr("anime_id AS id", "profile AS vector")
    neighbors_df = nearest_neighbors(
        points_df, len(_DIMENSIONS), count, tolerance=tolerance
    )
    return neighbors_df.withColumnRenamed("id", "anime_id")


def cluster_profiles(
    profiles: DataFrame, summary_path: str, clusters: int = 6
) -> DataFrame:
    """Assign each title a k-means ``cluster`` and its ``distance`` to that cluster's mean profile.

    Clusters are numbered by ascending mean score. Each cluster's ``mean_profile`` and number of
    ``titles`` are written to the new directory ``summary_path``.
    """
    centers = lit(_fit_centers(profiles, clusters)).cast("array<array<double>>")
    nearest_cluster = (
        array_position("distances", array_min("distances")).cast("int") - 1
    )
    assigned_df = profiles.withColumn("distances", transform(centers, _distance_to))
    assigned_df = assigned_df.withColumn("cluster", nearest_cluster)
    summary_df = assigned_df.groupBy("cluster").agg(
        array(*(avg(col("profile")[axis]) for axis in _DIMENSIONS)).alias(
            "mean_profile"
        ),
        F.count("*").alias("titles"),
    )
    broadcast_summary_df = broadcast(store(summary_df, summary_path))
    return assigned_df.join(broadcast_summary_df, "cluster").select(
        "anime_id",
        "votes",
        "cluster",
        _distance_to(col("mean_profile")).alias("distance"),
    )


def _fit_centers(profiles: DataFrame, clusters: int) -> list[list[float]]:
    """Fit k-means on distinct profiles weighted by title count, so duplicates add no cost."""
    distinct_df = materialize(
        profiles.groupBy("profile").agg(expr("double(count(*)) AS titles"))
    )
    centers = [row.profile for row in distinct_df.take(clusters + 1)]
    if len(centers) > clusters:
        points_df = distinct_df.select(
            array_to_vector(col("profile")).alias("features"), "titles"
        )
        kmeans = KMeans(k=clusters, weightCol="titles", maxIter=30, tol=1e-3, seed=1)
        model = kmeans.fit(points_df)
        # Initialization samples by distance and can find too few centers if a few outliers dominate.
        while (
            len(model.clusterCenters()) < clusters
            and kmeans.getInitSteps() < 8 * clusters
        ):
            model = kmeans.setInitSteps(4 * kmeans.getInitSteps()).fit(points_df)
        centers = [center.tolist() for center in model.clusterCenters()]
    return sorted(
        centers, key=lambda center: sum(i * share for i, share in enumerate(center))
    )


def _distance_to(center: Column) -> Column:
    return l2_norm(zip_with("profile", center, lambda x, y: x - y))
