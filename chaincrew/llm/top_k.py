"""Exact top-k search by inner product, with a three-phase uniform threshold (Cao and Wang, 2004).

A score is the sum of partial scores over ``n_lists`` slices of the components, so each block of
candidates holds that many score lists for a query.

1. The heads of all lists are gathered. The k-th best of their scores is a safe cutoff. Where the
   heads of a block end gives a ceiling on the scores of all its other candidates.
2. The cutoff goes back to the blocks whose ceiling reaches it, and to no others. A candidate can
   only reach it if one of its partial scores reaches the cutoff's ``n_lists``-th part, so each list
   gives up the entries above that.
3. The remaining partial scores of those entries are looked up, which settles them exactly.

Queries and candidates meet in tiles of bounded size, and a tile returns a few rows a query. Making
the lists costs one product for each pair; the later phases seldom add more than a trace to that.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc

from chaincrew.llm.arrays import item_positions, run_offsets
from chaincrew.llm.tasks import ship_library
from chaincrew.llm.vectors import (
    OVERFLOW_SCORE,
    max_abs,
    raise_on_overflow,
    to_matrix,
    to_bigint,
    to_integer_vectors,
)
from chaincrew.sources.workspace import materialize

_TILE_KEYS = ["tile_row", "tile_column"]
_RESULT_COLUMNS = ("tile_column", "is_ceiling", "query_id", "vec_id", "score")
# A head is this share of its list. The deeper it is, the lower the ceiling on the rest.
_HEAD_FRACTION = 1 / 12
_SCORE_BATCH_SIZE = 1 << 19
# Vectors with a larger component are multiplied apart, as they may need slower arithmetic.
_MAX_SMALL_MAGNITUDE = 1 << 20


def quantize(
    rows: DataFrame, column: str = "embedding", scale: int = 1024
) -> DataFrame:
    """``vec_id`` and a ``vector`` of ``floor(scale * x)``, once per id.

    Left out are rows without an id or a vector, and vectors with a null or non-finite component.
    Of several vectors with one id the least is taken.
    """
    known = to_integer_vectors(rows, column, scale).dropna(subset="vec_id")
    return known.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    n_lists: int = 2,
    query_block: int = 4096,
    candidate_block: int = 8192,
) -> DataFrame:
    """Each query's ``k`` best candidates: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both inputs are as ``quantize`` returns them. A candidate with the query's own id is skipped,
    and ties go to the smaller id. A query gets all candidates if there are fewer than ``k``, and no
    row if there are none. Vectors of different lengths are padded with zeros. Vectors of any size
    take part, but it is an error if a score that is to be returned does not fit 64 bits.
    """
    ship_library(queries.sparkSession)
    queries = materialize(queries.selectExpr("vec_id AS query_id", "vector"), "queries")
    candidates = materialize(candidates.select("vec_id", "vector"), "candidates")
    n_rows = max(1, math.ceil(queries.count() / query_block))
    n_columns = max(1, math.ceil(candidates.count() / candidate_block))
    queries = queries.selectExpr("*", f"pmod(xxhash64(query_id), {n_rows}) AS tile_row")
    candidates = candidates.selectExpr(
        "*", f"pmod(xxhash64(vec_id), {n_columns}) AS tile_column"
    )

    def search(asking: DataFrame, offered: DataFrame) -> DataFrame:
        def in_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            found = _search_tile(tile_queries, tile_candidates, k, n_lists)
            return pa.table(
                list(np.hstack([np.empty((5, 0), np.int64), *found])),
                names=_RESULT_COLUMNS,
            )

        return _cogroup_by_tile(asking, offered).applyInArrow(
            in_tile, ", ".join(f"{n} long" for n in _RESULT_COLUMNS)
        )

    def best_of(found: DataFrame) -> DataFrame:
        by_score = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = found.where("is_ceiling = 0").withColumn(
            "rank", dense_rank().over(by_score)
        )
        return ranked.where(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    heads = search(
        queries.selectExpr(
            "*", f"explode(sequence(0L, {n_columns - 1})) AS tile_column"
        ),
        candidates.selectExpr("*", f"explode(sequence(0L, {n_rows - 1})) AS tile_row"),
    )
    heads = materialize(heads, "list-heads")
    cutoffs = (
        best_of(heads).where(f"rank = {k}").selectExpr("query_id", "score AS cutoff")
    )
    # A query without a cutoff has so few candidates that all were among the heads.
    in_reach = (
        heads.where("is_ceiling = 1").join(cutoffs, "query_id").where("score >= cutoff")
    )
    visits = in_reach.select("query_id", "tile_column", "cutoff").distinct()
    asking = materialize(visits.join(queries, "query_id"), "open-queries")
    open_tiles = asking.select(_TILE_KEYS).distinct().toDF(*_TILE_KEYS)
    rest = search(asking, candidates.join(open_tiles, "tile_column"))
    best = best_of(heads.union(rest)).distinct()
    return best.withColumn("score", raise_on_overflow("score", "query_id", "vec_id"))


def _cogroup_by_tile(asking: DataFrame, candidates: DataFrame) -> PandasCogroupedOps:
    return asking.groupBy(_TILE_KEYS).cogroup(candidates.groupBy(_TILE_KEYS))


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, n_lists: int
) -> Iterator[np.ndarray]:
    """The first phase, or the second and third for queries that bring a cutoff."""
    for asking, offered in product(
        _split_by_magnitude(queries), _split_by_magnitude(candidates.sort_by("vec_id"))
    ):
        column = offered["tile_column"][0].as_py()
        vec_ids = offered["vec_id"].to_numpy()
        for some, lists in _score_lists(asking, offered, n_lists):
            query_ids = some["query_id"].to_numpy()
            if "cutoff" in some.column_names:
                thresholds = -(-some["cutoff"].to_numpy() // n_lists)
            else:
                # A head has more than k entries, as the query itself may be among them.
                depth = min(
                    max(k + 1, int(_HEAD_FRACTION * len(offered))), len(offered)
                )
                thresholds = np.partition(lists, -depth)[:, :, -depth]
                if depth < len(offered):
                    yield _stack_results(
                        column, 1, query_ids, 0, (thresholds - 1).sum(axis=0)
                    )
            chosen = (lists >= thresholds[..., None]).any(axis=0) & (
                query_ids[:, None] != vec_ids
            )
            query, candidate, scores = _aggregate_top_k(lists, chosen, k)
            yield _stack_results(
                column, 0, query_ids[query], vec_ids[candidate], scores
            )


def _split_by_magnitude(rows: pa.Table) -> list[pa.Table]:
    vectors = to_matrix(rows["vector"])
    ordinary = (
        (-_MAX_SMALL_MAGNITUDE < vectors) & (vectors < _MAX_SMALL_MAGNITUDE)
    ).all(axis=1)
    return [rows.filter(chosen) for chosen in (ordinary, ~ordinary) if chosen.any()]


def _score_lists(
    queries: pa.Table, candidates: pa.Table, n_lists: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """A few queries at a time with their exact partial scores, by list, query and candidate."""
    asked, offered = to_matrix(queries["vector"]), to_matrix(candidates["vector"])
    width = min(asked.shape[1], offered.shape[1])
    largest = max(width, 1) * max(max_abs(asked), 1) * max(max_abs(offered), 1)
    asked, offered = (
        _to_exact_dtype(side[:, :width], largest) for side in (asked, offered)
    )
    offered_slices = np.array_split(offered.T, n_lists)
    step = max(1, _SCORE_BATCH_SIZE // len(candidates))
    for first in range(0, len(queries), step):
        asked_slices = np.array_split(asked[first : first + step], n_lists, axis=1)
        lists = list(map(np.matmul, asked_slices, offered_slices))
        yield queries.slice(first, step), np.array(
            lists, np.int64 if largest < 2**62 else object
        )


def _to_exact_dtype(vectors: np.ndarray, largest_score: int) -> np.ndarray:
    """The vectors in the fastest type that holds their scores exactly."""
    if largest_score >= 2**62:
        return to_bigint(vectors)
    return vectors.astype(float if largest_score < 2**53 else np.int64)


def _aggregate_top_k(
    lists: np.ndarray, chosen: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Add up the chosen entries over all lists, and keep each query's best."""
    query, candidate = np.nonzero(chosen)
    scores = _clip_scores(lists[:, query, candidate].sum(axis=0))
    best = np.lexsort((-scores, query))[item_positions(run_offsets(query)) < k]
    return query[best], candidate[best], scores[best]


def _stack_results(*columns: np.ndarray | int) -> np.ndarray:
    *labels, scores = columns
    return np.stack(np.broadcast_arrays(*labels, _clip_scores(scores)))


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return scores.clip(-OVERFLOW_SCORE, OVERFLOW_SCORE).astype(np.int64)
