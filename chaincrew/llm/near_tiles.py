"""Final stage of near deduplication: tiled comparison of texts that are pure boilerplate.

These texts share their signatures and all their shingles with many others, so there is no selective
join key. They are packed into blocks of bounded size that colocate texts from the same bucket and
cluster. A tile is a pair of blocks that share a bucket with different clusters. No other tiles are
generated, and a bucket's largest cluster is never compared with itself. Within a tile, one pass
over a text counts its overlap with every text of the other block. Only pairs with enough overlap
are aligned, and only edges that merge two clusters are returned.

Work is evenly distributed and linear in the amount of text, unless a single bucket spans many
blocks of different clusters. Its tiles, like its candidate pairs, then grow quadratically with the
number of blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from chaincrew.functions.expressions import named
from chaincrew.llm.arrays import chunk_slices
from chaincrew.llm.components import EDGE_SCHEMA
from chaincrew.llm.order_minhash import (
    ShingleBitmapIndex,
    meets_alignment_threshold,
    min_required_matches,
)
from chaincrew.llm.tasks import ColumnBatch, map_batches, ship_library
from chaincrew.operators.ordered import number_rows
from chaincrew.sources.workspace import materialize

_BLOCK_SCHEMA = StructType(
    [
        StructField("class_id", ArrayType(LongType())),
        StructField("buckets", ArrayType(ArrayType(LongType()))),
        StructField("words", ArrayType(BinaryType())),
    ]
)


@dataclass(frozen=True)
class BlockLimits:
    """Maximum number of texts and words per block. An oversized text gets its own block."""

    block_texts: int = 512
    block_words: int = 500_000


def link_in_tiles(
    nodes: DataFrame,
    words: DataFrame,
    shingle_words: int,
    threshold: float,
    tiling: BlockLimits,
) -> DataFrame:
    """Return edges between the clusters of similar nodes that share one of their ``buckets``."""
    blocks = pack_blocks(nodes, words, tiling)
    tiles = build_tiles(blocks)
    for side in ("asking", "offered"):
        block_data = blocks.select(
            col("block").alias(side), struct("*").alias(f"{side}_block")
        )
        # Use a sort-merge join: boilerplate compresses so well that even a small file may be too
        # large to broadcast.
        tiles = tiles.join(block_data.hint("merge"), side).drop(side)
    return map_batches(
        tiles, partial(_link_tiles, shingle_words, threshold), EDGE_SCHEMA
    )


def pack_blocks(nodes: DataFrame, words: DataFrame, tiling: BlockLimits) -> DataFrame:
    """Return one row per ``block``, with arrays of its texts' cluster ids, buckets and words."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["words"], 4 * tiling.block_words):
                texts = batch.select(_BLOCK_SCHEMA.names)[row_slice]
                arrays = [
                    pa.ListArray.from_arrays([0, len(texts)], column)
                    for column in texts.columns
                ]
                yield pa.record_batch(arrays, to_arrow_schema(_BLOCK_SCHEMA))

    ship_library(nodes.sparkSession)
    # Global row numbers keep the blocks full regardless of the number of partitions.
    keyed = nodes.selectExpr(
        "* EXCEPT (leaders)", "array_min(leaders) AS home", "0 AS lot"
    )
    numbered = number_rows(keyed, ["lot"], ["home", "class_id", "node"], "place")
    batched = numbered.withColumn("lot", expr(f"(place - 1) div {tiling.block_texts}"))
    blocks = (
        batched.join(words, "node").groupBy("lot").applyInArrow(pack, _BLOCK_SCHEMA)
    )
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "text-blocks"
    )


def build_tiles(blocks: DataFrame) -> DataFrame:
    """Return the block pairs (``asking``, ``offered``) sharing a bucket with different clusters."""
    texts = blocks.selectExpr("block", "inline(arrays_zip(class_id, buckets))")
    entries = texts.selectExpr("block", "class_id", "explode(buckets) AS bucket")
    single_cluster = "if(min(class_id) = max(class_id), min(class_id), NULL)"
    bucket_blocks = entries.groupBy("bucket", "block").agg(
        *named(only_class=single_cluster)
    )
    # Each bucket now has one row per block, regardless of how many texts it holds.
    counted = bucket_blocks.selectExpr(
        "*", "count(only_class) OVER (PARTITION BY bucket, only_class) AS n"
    )
    largest_cluster = (
        "max_by(only_class, struct(n, only_class)) OVER (PARTITION BY bucket)"
    )
    flagged = counted.selectExpr(
        "*", f"coalesce(only_class = {largest_cluster}, false) AS is_main"
    )
    joined = (
        flagged.where("NOT is_main").alias("a").join(bucket_blocks.alias("b"), "bucket")
    )
    mixed = joined.where("coalesce(a.only_class <> b.only_class, true)")
    sides = named(
        asking="least(a.block, b.block)", offered="greatest(a.block, b.block)"
    )
    return mixed.select(*sides).distinct()


class _Block(NamedTuple):
    classes: np.ndarray
    buckets: pa.ListArray
    texts: list[np.ndarray]

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Block":
        texts = [np.frombuffer(words, np.uint32) for words in row["words"].as_py()]
        return cls(row["class_id"].values.to_numpy(), row["buckets"].values, texts)


def _link_tiles(
    size: int, threshold: float, tiles: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in tiles:
        for left, right in zip(
            batch["asking_block"], batch["offered_block"], strict=True
        ):
            edges = list(
                _find_tile_edges(_Block.of(left), _Block.of(right), size, threshold)
            )
            source, target = np.array(edges, np.int64).reshape(-1, 2).T
            yield {"source": source, "target": target}


def _find_tile_edges(
    left: _Block, right: _Block, size: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the clusters that match across the tile's two blocks."""
    index = ShingleBitmapIndex(right.texts, size)
    lengths = np.array(list(map(len, right.texts)))
    clusters = np.concatenate([left.classes, right.classes])
    left_clusters, right_clusters = np.split(clusters, [len(left.texts)])
    for i, candidates in enumerate(_shared_bucket_masks(left.buckets, right.buckets)):
        words = left.texts[i]
        min_matches = min_required_matches(np.maximum(lengths, len(words)), threshold)
        is_eligible = (right_clusters != left_clusters[i]) & (
            min_matches <= np.minimum(lengths, len(words))
        )
        if len(candidates := np.flatnonzero(candidates & is_eligible)) > 1:
            candidates = candidates[
                index.n_seeded(words, candidates) >= min_matches[candidates]
            ]
        while len(
            candidates := candidates[right_clusters[candidates] != left_clusters[i]]
        ):
            candidate = candidates[0]
            candidates = candidates[1:]
            if meets_alignment_threshold(
                words, right.texts[candidate], size, threshold
            ):
                yield left_clusters[i], right_clusters[candidate]
                clusters[clusters == right_clusters[candidate]] = left_clusters[i]


def _shared_bucket_masks(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[np.ndarray]:
    """For each bucket list in ``left``, yield a mask of the lists in ``right`` that overlap it."""
    buckets = right.flatten().to_numpy()
    order = np.argsort(buckets)
    buckets, right_rows = (
        buckets[order],
        pc.list_parent_indices(right).to_numpy()[order],
    )
    for left_buckets in left.to_pylist():
        shares_bucket = np.zeros(len(right), bool)
        bounds = (
            np.searchsorted(buckets, left_buckets, side) for side in ("left", "right")
        )
        for start, stop in zip(*bounds, strict=True):
            shares_bucket[right_rows[start:stop]] = True
        yield shares_bucket
