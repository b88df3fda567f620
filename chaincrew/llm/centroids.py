"""Exact integer k-means that finds the nearest centroid with pairwise bisector tests.

A point ``x`` is closer to centroid ``b`` than to ``a`` exactly when ``2 (b - a) . x > b.b - a.a``.
With that normal and threshold precomputed for every pair, one inner product compares two centroids.
Starting from centroid 0, each centroid is compared with the nearest so far, for ``k - 1`` tests in
total. The comparison is strict, so ties go to the lower cluster index.

Only the centroids are rounded, so the result does not depend on partitioning or task retries. In
each iteration a task returns one sum per centroid and component, so vectors are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, sha2

from chaincrew.llm.arrays import run_offsets
from chaincrew.llm.tasks import ColumnBatch, map_batches
from chaincrew.llm.vectors import max_abs, to_matrix, to_bigint, to_integer_vectors
from chaincrew.sources.workspace import materialize

# Each task caches up to 128 MB of normals, enough for 724 centroids of 64 components.
# Normals for any further centroids are recomputed for each batch of points.
MAX_CACHED_NORMAL_COMPONENTS = 1 << 24

_POINT_BATCH_SIZE = 2048


class Bisectors:
    """Pairwise bisector tests for centroids given as rows of Python integers."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids

    def assign(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors as an overflow-safe integer matrix and each one's cluster index."""
        dim = self.centroids.shape[1]
        if (pc.list_value_length(vectors).to_numpy() != dim).any():
            raise ValueError(f"Every vector must have {dim} components")
        points = to_matrix(vectors)
        if 5 * dim * max(max_abs(points), self._magnitude) ** 2 < 2**63:
            points = points.astype(np.int64)
            tests = self._narrow_tests()
        else:
            points = to_bigint(points)
            tests = self._tests(self.centroids)
        nearest = np.zeros(len(points), np.intp)
        for candidate, (normals, thresholds) in enumerate(tests, 1):
            projections = np.einsum("ij,ij->i", points, normals[nearest])
            nearest[projections > thresholds[nearest]] = candidate
        return points, nearest

    def distances(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return each point's squared distance to its centroid, given the output of ``assign``."""
        diffs = points - self.centroids.astype(points.dtype)[clusters]
        return np.einsum("ij,ij->i", diffs, diffs)

    @cached_property
    def _magnitude(self) -> int:
        return max_abs(self.centroids)

    @cached_property
    def _narrow(self) -> np.ndarray:
        return self.centroids.astype(np.int64)

    @cached_property
    def _kept_tests(self) -> list[tuple[np.ndarray, np.ndarray]]:
        n_cached = math.isqrt(
            2 * MAX_CACHED_NORMAL_COMPONENTS // max(self.centroids.shape[1], 1)
        )
        return list(self._tests(self._narrow[:n_cached]))

    def _narrow_tests(self) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        return chain(
            self._kept_tests, self._tests(self._narrow, len(self._kept_tests) + 1)
        )

    @staticmethod
    def _tests(
        centroids: np.ndarray, start: int = 1
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each centroid's normals and thresholds against all preceding centroids."""
        sq_norms = (centroids * centroids).sum(axis=1)
        for j in range(start, len(centroids)):
            yield 2 * (centroids[j] - centroids[:j]), sq_norms[j] - sq_norms[:j]


def prepare_points(
    df: DataFrame, n_components: int, column: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Materialize ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for reuse across iterations.

    Only vectors with exactly ``n_components`` finite components are kept. Duplicate rows and rows
    with a null id are included.
    """
    return materialize(
        to_integer_vectors(df.filter(F.size(column) == n_components), column, scale),
        "points",
    )


def fit_centroids(
    points: DataFrame, k: int = 8, n_rounds: int = 10, seed: int = 3
) -> np.ndarray:
    """Initialize the centroids and run ``refine_centroids`` for up to ``n_rounds`` iterations.

    The initial centroids are the first ``k`` points ordered by the SHA-256 of ``<seed>:<vec_id>``,
    or all points if there are fewer. Null ids sort last, and ties are broken by vector.
    """
    if k < 1:
        raise ValueError("There must be at least one centroid")
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial = (
        points.orderBy(id_hash.asc_nulls_last(), "vector")
        .limit(k)
        .select("vector")
        .toArrow()
    )
    return refine_centroids(points, to_bigint(to_matrix(initial["vector"])), n_rounds)


def refine_centroids(
    points: DataFrame, centroids: np.ndarray, n_rounds: int
) -> np.ndarray:
    """Run up to ``n_rounds`` more iterations of Lloyd's algorithm on existing or new points.

    Each iteration moves a centroid to the mean of its points, rounded down. Centroids of empty
    clusters are unchanged. Iteration stops early only when no centroid moves.
    """
    for _ in range(n_rounds if len(centroids) else 0):
        previous = centroids
        centroids = _update_centroids(points, centroids)
        if np.array_equal(previous, centroids):
            break
    return centroids


def assign_points(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``vec_id``, nearest ``cluster`` and squared ``distance``, which must fit in int64."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        bisectors = Bisectors(centroids)
        for batch in _slice_batches(batches):
            vectors, clusters = bisectors.assign(batch["vector"])
            distances = bisectors.distances(vectors, clusters)
            _check_int64_range(distances.max(), "A squared distance")
            yield {
                "vec_id": batch["vec_id"],
                "cluster": clusters,
                "distance": distances.astype(np.int64),
            }

    schema = "vec_id long, cluster int, distance long"
    return map_batches(points.select("vec_id", "vector"), assign_partition, schema)


def describe_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``centroid``, ``size``, ``cluster_inertia`` and total ``inertia`` per ``cluster``."""
    decimal_distance = col("distance").cast("decimal(28, 0)")
    stats = assignments.groupBy("cluster").agg(count("*"), F.sum(decimal_distance))
    sizes = [0] * len(centroids)
    inertias = [0] * len(centroids)
    for cluster, size, inertia in stats.collect():
        sizes[cluster], inertias[cluster] = size, int(inertia)
    _check_int64_range(sum(inertias), "The inertia")
    columns = {
        "cluster": pa.array(range(len(centroids)), pa.int32()),
        "centroid": pa.array(centroids.tolist(), pa.list_(pa.decimal128(38, 0))),
        "size": pa.array(sizes, pa.int64()),
        "cluster_inertia": pa.array(inertias, pa.int64()),
        "inertia": pa.array([sum(inertias)] * len(centroids), pa.int64()),
    }
    return assignments.sparkSession.createDataFrame(pa.table(columns))


def collect_centroids(clusters: DataFrame) -> np.ndarray:
    """Collect centroids from saved ``describe_clusters`` output for refinement or assignment."""
    ordered = clusters.select("cluster", "centroid").toArrow().sort_by("cluster")
    centroids = [[*map(int, centroid)] for centroid in ordered["centroid"].to_pylist()]
    return np.array(centroids, object) if centroids else np.empty((0, 0), object)


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    # The extra last column holds each cluster's point count.
    shape = len(centroids), centroids.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        bisectors = Bisectors(centroids)
        sums = np.zeros(shape, object)
        for batch in _slice_batches(batches):
            vectors, clusters = bisectors.assign(batch["vector"])
            order = np.argsort(clusters)
            runs = run_offsets(clusters[order])
            totals = np.column_stack(
                [np.add.reduceat(vectors[order], runs[:-1]), np.diff(runs)]
            )
            sums[clusters[order[runs[:-1]]]] += to_bigint(totals)
        yield {"cell": np.arange(sums.size), "total": list(map(Decimal, sums.flat))}

    partials = map_batches(
        points.select("vector"), sum_partition, "cell int, total decimal(38, 0)"
    )
    sums = np.zeros(shape, object)
    for cell, total in partials.groupBy("cell").sum("total").collect():
        sums.flat[cell] = int(total)
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _POINT_BATCH_SIZE):
            yield batch.slice(offset, _POINT_BATCH_SIZE)


def _check_int64_range(value: int, description: str) -> None:
    if value >= 2**63:
        raise OverflowError(f"{description} does not fit 64 bits; use a smaller scale")
