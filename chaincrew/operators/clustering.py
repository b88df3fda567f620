"""Feature standardization and k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from chaincrew.functions.expressions import named

_POINTS_PER_TASK = 1_000_000
_CONVERGENCE_RATIO = 0.98


def standardize(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert each feature to a z-score; constant features become 0. Reads ``points`` twice."""
    # Partial sums are merged in nondeterministic order, so round to keep reruns reproducible.
    stats_template = "array(round(avg({0}), 13), round(stddev_pop({0}), 13))"
    stats = points.selectExpr(*map(stats_template.format, features)).first()
    return points.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(features, stats, strict=True)
        }
    )


def k_means(
    points: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Add a 0-based ``cluster`` label and ``center_distance``, the distance to its centroid.

    All ``k`` labels are used if there are at least ``k`` distinct points, and at least 98% of the
    points are nearest to their own centroid. ``points`` is read several times, and the result does
    not depend on its partitioning.
    """
    n_points = points.count()
    if not n_points:
        return points.selectExpr("*", "0 AS cluster", "0D AS center_distance")
    centers = _init_centers(points, features, k, seed, n_points)
    mean_agg = named(mean=f"array({', '.join(f'avg({name})' for name in features)})")
    sq_distance = _squared_distance(
        features, [f"mean[{i}]" for i in range(len(features))]
    )
    while True:
        assigned = _assign_clusters(
            points, features, _reseed_empty_clusters(points, features, centers, k)
        )
        centers = [
            row.mean
            for row in sorted(assigned.groupBy("cluster").agg(*mean_agg).collect())
        ]
        with_distance = assigned.withColumn(
            "mean", lit(centers)[col("cluster")]
        ).selectExpr(*points.columns, "cluster AS own", f"{sq_distance} AS own_gap")
        converged = _assign_clusters(with_distance, features, centers).filter(
            "own_gap <= gap"
        )
        if converged.count() >= _CONVERGENCE_RATIO * n_points:
            return with_distance.selectExpr(
                *points.columns, "own AS cluster", "sqrt(own_gap) AS center_distance"
            )


def _init_centers(
    points: DataFrame, features: Sequence[str], k: int, seed: int, n_points: int
) -> list[list[float]]:
    # Seeded initialization depends on row order, so partition and sort by the feature values.
    partitioned = points.repartition(1 + n_points // _POINTS_PER_TASK, *features)
    vectors = partitioned.sortWithinPartitions(*features).select(
        array_to_vector(array(*features)).alias("features")
    )
    model = KMeans(k=k, seed=seed, maxIter=100, tol=5e-3).fit(vectors)
    return sorted(center.tolist() for center in model.clusterCenters())


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centers: list[list[float]], k: int
) -> list[list[float]]:
    """Reseed each empty cluster with the point farthest from its nearest center."""
    while True:
        farthest = (
            f"max(struct(gap, array({', '.join(features)}) AS point)) AS farthest"
        )
        nonempty = (
            _assign_clusters(points, features, centers)
            .groupBy("cluster")
            .agg(expr(farthest))
            .collect()
        )
        centers = [
            centers[cluster] for cluster in sorted(row.cluster for row in nonempty)
        ]
        sq_distance, point = max(row.farthest for row in nonempty)
        if len(centers) == k or sq_distance == 0:
            return centers
        centers.append(point)


def _assign_clusters(
    points: DataFrame, features: Sequence[str], centers: list[list[float]]
) -> DataFrame:
    candidates = ", ".join(
        f"named_struct('gap', {_squared_distance(features, [f'{x!r}D' for x in center])}, "
        f"'cluster', {cluster})"
        for cluster, center in enumerate(centers)
    )
    nearest = points.selectExpr("*", f"array_min(array({candidates})) AS nearest")
    return nearest.select(*points.columns, "nearest.*")


def _squared_distance(features: Sequence[str], center: Sequence[str]) -> str:
    return " + ".join(
        f"pow({a} - ({b}), 2)" for a, b in zip(features, center, strict=True)
    )
