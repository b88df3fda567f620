"""Hard negative mining: find rows with a different label that score almost as high as a positive.

Scores are integer inner products, computed in tiles with Strassen's algorithm. The first pass keeps
a top-k heap of same-label positives per anchor. After the heaps are merged across tasks, each
positive defines a score window, and a second pass over all candidates keeps a top-k heap per
window. Each task returns only its heaps, regardless of how many pairs it scores.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, row_number, struct

from chaincrew.llm.arrays import lengths_to_offsets, item_row_indices, item_positions
from chaincrew.llm.grid import QUERY_BLOCK_SIZE, search_in_blocks
from chaincrew.llm.heaps import TopKHeaps
from chaincrew.llm.strassen import strassen_product
from chaincrew.llm.tasks import ColumnBatch
from chaincrew.llm.vectors import (
    fix_overflowed_scores,
    raise_on_overflow,
    to_int64,
    to_matrix,
    to_integer_vectors,
)
from chaincrew.sources.workspace import materialize

TILE_SIZE = 512


def labelled_vectors(
    df: DataFrame, column: str = "embedding", label: str = "label", scale: int = 256
) -> DataFrame:
    """Return one row per ``vec_id``: an integer ``label`` and a ``vector`` of ``floor(scale * x)``.

    Rows with a null id, label or vector are dropped, as are vectors with a null or non-finite
    component. Duplicate ids keep the row with the smallest label and vector. The result is
    materialized in the shared folder because mining reads it several times.
    """
    vectors = to_integer_vectors(
        df, column, scale, col(label).cast("long").alias("label")
    )
    valid = vectors.dropna(subset=["vec_id", "label"])
    deduped = valid.groupBy("vec_id").agg(
        F.min(struct("label", "vector")).alias("least")
    )
    return materialize(deduped.select("vec_id", "least.*"), "labelled-vectors")


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    anchor_block: int = QUERY_BLOCK_SIZE,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Find the top negatives within the score window of each anchor's top positives.

    Both inputs must be in the format returned by ``labelled_vectors``. Positives have the anchor's
    label and a different id. Negatives have a different label and a score within the inclusive
    ``window`` percentages of the positive's score. Ranking is by score descending, then id.
    Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id`` and both scores.

    If there are fewer positives or negatives than requested, all are used; if there are none, no
    row is returned. A positive scoring below zero has an empty window and also produces no rows.
    Shorter vectors are treated as zero-padded. Fails if an output score does not fit in int64.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= window[0] < window[1] <= 100:
        raise ValueError(
            "Ask for at least one positive and negative, in a window within 0 to 100"
        )
    anchors, candidates = (
        df["vec_id", "label", "vector"] for df in (anchors, candidates)
    )
    pair_schema = "anchor_id long, positive_id long, positive_score long"
    positives = search_in_blocks(
        anchors,
        candidates,
        partial(_search_positives, n_positives, tile),
        pair_schema,
        anchor_block,
        "label",
    )
    top_positives = _merge_heaps(
        positives, ["anchor_id"], "positive", n_positives
    ).filter("positive_score >= 0")
    positives_by_anchor = top_positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        collect_list(struct("positive_id", "positive_score")).alias("positives")
    )
    negatives = search_in_blocks(
        materialize(anchors.join(positives_by_anchor, "vec_id"), "anchors"),
        candidates,
        partial(_search_negatives, n_negatives, window, tile),
        f"{pair_schema}, negative_id long, negative_score long",
        anchor_block,
    )
    return _merge_heaps(
        negatives, ["anchor_id", "positive_id"], "negative", n_negatives
    ).select(
        *("anchor_id", "positive_id", "rank", "negative_id"),
        raise_on_overflow("positive_score", "anchor_id", "positive_id"),
        "negative_score",
    )


def _merge_heaps(
    entries: DataFrame, key_cols: list[str], prefix: str, size: int
) -> DataFrame:
    """Merge per-task heaps by ranking their entries and keeping the top ``size`` per key."""
    rank_window = Window.partitionBy(*key_cols).orderBy(
        desc(f"{prefix}_score"), f"{prefix}_id"
    )
    return entries.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= size
    )


class _Tile(NamedTuple):
    """A contiguous slice of anchors or candidates starting at row index ``first``."""

    first: int
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def cut(cls, rows: pa.Table | pa.RecordBatch, size: int) -> Iterator["_Tile"]:
        for offset in range(0, len(rows), size):
            chunk = rows.slice(offset, size)
            ids = chunk["vec_id"].to_numpy()
            labels = chunk["label"].to_numpy()
            yield cls(offset, ids, labels, to_matrix(chunk["vector"]))

    def scores(self, other: "_Tile") -> np.ndarray:
        dim = min(self.vectors.shape[1], other.vectors.shape[1])
        left = self.vectors[:, :dim]
        right = other.vectors[:, :dim]
        right_t = np.ascontiguousarray(to_int64(right).T)
        return fix_overflowed_scores(
            strassen_product(to_int64(left), right_t), left, right
        )


def _iter_tile_pairs(
    anchors: pa.Table, stripe: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[_Tile, _Tile]]:
    anchor_tiles = list(_Tile.cut(anchors, size))
    for batch in stripe:
        for candidate_tile in _Tile.cut(batch, size):
            yield from ((anchor_tile, candidate_tile) for anchor_tile in anchor_tiles)


def _search_positives(
    size: int, tile: int, anchors: pa.Table, stripe: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    heaps = TopKHeaps(len(anchors), size)
    for anchor_tile, candidate_tile in _iter_tile_pairs(anchors, stripe, tile):
        # Both sides are sorted by label, so most tile pairs have disjoint label ranges.
        if (
            anchor_tile.labels[0] <= candidate_tile.labels[-1]
            and candidate_tile.labels[0] <= anchor_tile.labels[-1]
        ):
            scores = anchor_tile.scores(candidate_tile)
            is_positive = (anchor_tile.labels[:, None] == candidate_tile.labels) & (
                anchor_tile.ids[:, None] != candidate_tile.ids
            )
            min_scores = heaps.floors[
                anchor_tile.first : anchor_tile.first + len(scores), None
            ]
            row, column = np.nonzero(is_positive & (scores >= min_scores))
            heaps.push(
                anchor_tile.first + row, scores[row, column], candidate_tile.ids[column]
            )
    anchor_idx, scores, ids = heaps.entries()
    anchor_ids = anchors["vec_id"].to_numpy()
    yield {
        "anchor_id": anchor_ids[anchor_idx],
        "positive_id": ids,
        "positive_score": scores,
    }


def _search_negatives(
    size: int,
    window: tuple[int, int],
    tile: int,
    anchors: pa.Table,
    stripe: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    positives = pc.list_flatten(anchors["positives"])
    positive_ids, positive_scores = (
        column.to_numpy() for column in positives.flatten()
    )
    lows = -_floor_percent(-positive_scores, window[0])
    highs = _floor_percent(positive_scores, window[1])
    offsets = lengths_to_offsets(pc.list_value_length(anchors["positives"]).to_numpy())
    heaps = TopKHeaps(len(positives), size)
    for anchor_tile, candidate_tile in _iter_tile_pairs(anchors, stripe, tile):
        scores = anchor_tile.scores(candidate_tile)
        tile_offsets = offsets[anchor_tile.first : anchor_tile.first + len(scores) + 1]
        windows = slice(tile_offsets[0], tile_offsets[-1])
        starts = tile_offsets[:-1] - tile_offsets[0]
        # Prefilter on each anchor's overall score range so few scores need a per-window check.
        min_scores = np.minimum.reduceat(
            np.maximum(lows[windows], heaps.floors[windows]), starts
        )
        max_scores = np.maximum.reduceat(highs[windows], starts)
        in_range = (scores >= min_scores[:, None]) & (scores <= max_scores[:, None])
        row, column = np.nonzero(
            in_range & (anchor_tile.labels[:, None] != candidate_tile.labels)
        )
        pair_offsets = lengths_to_offsets(np.diff(tile_offsets)[row])
        row, column = (
            row[item_row_indices(pair_offsets)],
            column[item_row_indices(pair_offsets)],
        )
        heap_idx = tile_offsets[row] + item_positions(pair_offsets)
        score = scores[row, column]
        in_window = (lows[heap_idx] <= score) & (score <= highs[heap_idx])
        heaps.push(
            heap_idx[in_window], score[in_window], candidate_tile.ids[column[in_window]]
        )
    heap_idx, scores, ids = heaps.entries()
    yield {
        "anchor_id": anchors["vec_id"].to_numpy()[item_row_indices(offsets)[heap_idx]],
        "positive_id": positive_ids[heap_idx],
        "positive_score": positive_scores[heap_idx],
        "negative_id": ids,
        "negative_score": scores,
    }


def _floor_percent(values: np.ndarray, percent: int) -> np.ndarray:
    """Compute ``floor(values * percent / 100)`` without overflowing the intermediate product."""
    quotient, remainder = np.divmod(values, 100)
    return quotient * percent + remainder * percent // 100
