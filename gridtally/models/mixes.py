"""Fuel mix vectors and k-means clustering of respondents' monthly mixes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    desc,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    transform,
    when,
)

from gridtally.functions.arrays import squared_distance, total
from gridtally.functions.fuels import FAMILIES, MEGAWATTHOURS, fuel_family
from gridtally.operators.rollup import with_month
from gridtally.session import checkpoint

TYPICAL_MIX_SCHEMA = "cluster_id int, months bigint, shares map<string, double>"


class Clustering(NamedTuple):
    """Each respondent-month's cluster and distance to the cluster mean, and the means in ``TYPICAL_MIX_SCHEMA``."""

    assignments: DataFrame
    typical_mixes: DataFrame


def sum_by_fuel_family(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum positive MWh readings per key across all time zones into a ``sums`` array in ``FAMILIES`` order."""
    generation = readings.withColumn("family", fuel_family()).filter(
        (col("amount") > 0)
        & (col("units") == MEGAWATTHOURS)
        & col("respondent_code").isNotNull()
        & col("family").isin(*FAMILIES)
    )
    amount = col("amount").cast("double")
    sums = [
        F.sum(when(col("family") == family, amount).otherwise(0.0))
        for family in FAMILIES
    ]
    return generation.groupBy(*keys).agg(array(*sums).alias("sums"))


def cluster_months(
    readings: DataFrame, num_clusters: int = 5, seeds: Sequence[int] = (1, 2, 3)
) -> Clustering:
    """Cluster respondent-months by fuel family shares, running k-means once per seed and keeping the best fit.

    Returns fewer than ``num_clusters`` clusters only if there are fewer distinct mixes.
    """
    keys = ["respondent_code", "month"]
    points = checkpoint(
        sum_by_fuel_family(with_month(readings), keys)
        .withColumn("whole", total(col("sums")))
        .select(
            *keys,
            transform("sums", lambda amount: amount / col("whole")).alias("shares"),
        )
    )
    centroids = (
        [] if points.isEmpty() else _fit_best_centroids(points, num_clusters, seeds)
    )
    centroids, means = _fill_empty_clusters(points, centroids, num_clusters)

    assignments = points.withColumn(
        "cluster_id", _nearest_centroid(centroids)["cluster_id"]
    )
    distance = sqrt(
        squared_distance(col("shares"), _vectors_literal(means)[col("cluster_id")])
    )
    shares_by_family = map_from_arrays(lit(list(FAMILIES)), "mean")
    return Clustering(
        assignments.select(*keys, "cluster_id", distance.alias("distance")),
        _summarize_clusters(assignments).select(
            "cluster_id", "months", shares_by_family.alias("shares")
        ),
    )


def _fit_best_centroids(
    points: DataFrame, num_clusters: int, seeds: Sequence[int]
) -> list[list[float]]:
    vectors = points.select(array_to_vector("shares").alias("features"))
    models = [
        KMeans(k=num_clusters, seed=seed, tol=1e-3).fit(vectors) for seed in seeds
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _fill_empty_clusters(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> tuple[list[list[float]], list[list[float]]]:
    """Return centroids that each have at least one assigned point, and the mean of each cluster.

    K-means can leave a cluster empty. Its centroid is then reinitialized at the point farthest from any centroid.
    """
    while True:
        assignments = points.select(
            "shares", _nearest_centroid(centroids).alias("nearest")
        ).select("shares", "nearest.*")
        non_empty_clusters: list[Row] = sorted(
            _summarize_clusters(assignments).collect()
        )
        centroids = [centroids[cluster.cluster_id] for cluster in non_empty_clusters]
        if len(non_empty_clusters) < num_clusters:
            farthest_point = (
                assignments.filter(col("gap") > 0)
                .orderBy(desc("gap"), "shares")
                .first()
            )
            if farthest_point:
                centroids.append(farthest_point.shares)
                continue
        return centroids, [cluster.mean for cluster in non_empty_clusters]


def _summarize_clusters(assignments: DataFrame) -> DataFrame:
    mean = array(*[avg(col("shares")[index]) for index in range(len(FAMILIES))])
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("months"), mean.alias("mean")
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct with the squared distance (``gap``) and ``cluster_id`` of the centroid nearest to ``shares``."""

    def score_centroid(centroid: Column, index: Column) -> Column:
        return struct(
            squared_distance(col("shares"), centroid).alias("gap"),
            index.alias("cluster_id"),
        )

    return array_min(transform(_vectors_literal(centroids), score_centroid))


def _vectors_literal(vectors: list[list[float]]) -> Column:
    return lit(vectors).cast("array<array<double>>")
