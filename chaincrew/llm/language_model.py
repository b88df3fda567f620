"""Distributed training of the attention model, and document scoring.

Training uses local AdaGrad with periodic model averaging. The corpus is split into shards, one per
round. In each round, every worker trains from the current weights on its own documents, and Spark
averages the weight deltas. Each token is seen once, and a failed task only retries its part of one
shard.

An averaged update is about as large as a single worker's, so the number of workers scales only with
corpus size. Documents are assigned to workers by hash, which makes the model independent of the
file layout and the cluster.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from chaincrew.functions.expressions import named
from chaincrew.llm.arrays import from_flat, to_flat
from chaincrew.llm.attention import (
    Architecture,
    AttentionModel,
    HuffmanTree,
    Weights,
    init_weights,
)
from chaincrew.llm.corpus import text_hash, select_texts
from chaincrew.llm.tasks import map_batches, map_partitions, map_chunks
from chaincrew.llm.tokenizing import ENCODING_CHUNK_BYTES, JsonTokenizer
from chaincrew.sources.workspace import materialize

# Weight deltas are shuffled in blocks of this size; unchanged blocks are not sent.
_BLOCK_SIZE = 1024
_TOKEN_COUNT_BLOCK = -1
_IDS_CHUNK_OPTIONS = {"sized_by": "ids", "portion_bytes": 1 << 21}
# Documents are sorted by hash bucket ("lot"), so reading one shard skips the other shards' pages.
_N_HASH_BUCKETS = 720


def encode_corpus(docs: DataFrame, tokenizer: JsonTokenizer, end_id: int) -> DataFrame:
    """Tokenize the corpus and materialize ``doc_id``, ``text_hash`` and ``ids`` for later passes.

    Every text, including a null or empty one, is terminated by ``end_id``. Token ids are stored in
    the smallest integer type that fits.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    n_ids = tokenizer.n_ids

    def encode(chunk: pa.RecordBatch) -> dict:
        ids, offsets = tokenizer_bc.value.encode_documents(chunk["text"], end_id)
        packed = from_flat(ids.astype(np.min_scalar_type(n_ids)), offsets)
        return {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "ids": packed,
        }

    schema = "doc_id long, text_hash long, ids binary"
    texts = select_texts(docs, text_hash())
    encoded = map_chunks(texts, encode, schema, portion_bytes=ENCODING_CHUNK_BYTES)
    bucket = pmod(F.hash("doc_id", "text_hash"), lit(_N_HASH_BUCKETS))
    return materialize(
        encoded.withColumn("lot", bucket).sortWithinPartitions("lot"), "token-ids"
    )


def train_language_model(
    encoded: DataFrame,
    n_ids: int,
    architecture: Architecture = Architecture(),
    n_shards: int = 4,
    rate: float = 0.7,
    tokens_per_worker: int = 8_000_000,
) -> AttentionModel:
    """Train on all ``encoded`` documents, decaying the learning rate after each shard.

    Duplicate rows are trained on each time they occur. Empty input gives a uniform distribution
    over token ids.
    """
    counts = _count_ids(encoded, n_ids)
    model = AttentionModel(
        architecture,
        HuffmanTree(counts, architecture),
        init_weights(n_ids, architecture),
    )
    n_workers = max(math.ceil(counts.sum() / tokens_per_worker), 1)
    doc_hash = xxhash64("doc_id", "text_hash")
    worker_id = pmod(doc_hash, lit(n_workers)).cast("int")
    for shard in range(n_shards):
        start, stop = (_N_HASH_BUCKETS * i // n_shards for i in (shard, shard + 1))
        docs = encoded.filter(col("lot").between(start, stop - 1))
        docs = docs.repartitionById(n_workers, worker_id).sortWithinPartitions(doc_hash)
        model_bc = encoded.sparkSession.sparkContext.broadcast(model)
        train = partial(
            _train_partition, model_bc, rate * (1 - shard / n_shards), shard
        )
        schema = "block int, n_tokens long, change binary"
        deltas = map_partitions(docs.select("ids"), train, schema, **_IDS_CHUNK_OPTIONS)
        sums = map_batches(
            deltas.repartition("block"), _sum_weight_deltas, "block int, change binary"
        )
        model = replace(model, weights=_apply_mean_delta(model.weights, sums.toArrow()))
        model_bc.unpersist()
    return model


def score_documents(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_subwords`` and ``score`` (log10 probability) per row.

    Duplicate rows and rows with a null id are scored too. Long documents are never truncated.
    """
    model_bc = encoded.sparkSession.sparkContext.broadcast(model)

    def score(chunk: pa.RecordBatch) -> dict:
        ids, offsets = _unpack_ids(chunk, model_bc.value.n_ids)
        return {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "n_subwords": np.diff(offsets),
            "score": model_bc.value.log10_probabilities(ids, offsets),
        }

    schema = "doc_id long, text_hash long, n_subwords long, score double"
    return map_chunks(
        encoded.select("doc_id", "text_hash", "ids"),
        score,
        schema,
        **_IDS_CHUNK_OPTIONS,
    )


def _unpack_ids(chunk: pa.RecordBatch, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    return to_flat(chunk["ids"], np.min_scalar_type(n_ids))


def _count_ids(encoded: DataFrame, n_ids: int) -> np.ndarray:
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(n_ids, np.int64)
        for chunk in parts:
            counts += np.bincount(_unpack_ids(chunk, n_ids)[0], minlength=n_ids)
        yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_partitions(
        encoded.select("ids"), count, "id long, n long", **_IDS_CHUNK_OPTIONS
    )
    totals = partial_counts.groupBy("id").agg(*named(n="sum(n)")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), n_ids)


def _train_partition(
    shared: Broadcast, rate: float, share: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Train on one partition of shard ``share`` and yield the weight deltas and token count.

    An extra block of ones is emitted so that its weighted sum gives the total token count.
    """
    initial_model = shared.value
    model = initial_model.copy()
    rng = np.random.default_rng([share, TaskContext.get().partitionId()])
    n_tokens = 0
    for chunk in parts:
        ids, offsets = _unpack_ids(chunk, model.n_ids)
        model.learn(ids, offsets, rate, rng)
        n_tokens += len(ids)
    delta = _weights_to_blocks(model.weights) - _weights_to_blocks(
        initial_model.weights
    )
    changed = np.flatnonzero(delta.any(axis=1))
    yield {
        "block": np.append(_TOKEN_COUNT_BLOCK, changed),
        "n_tokens": np.full(len(changed) + 1, n_tokens),
        "change": _pack_weight_blocks(
            np.vstack([np.ones(_BLOCK_SIZE), delta[changed]], dtype=np.float32)
        ),
    }


def _sum_weight_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Sum the deltas per block, weighted by token count. Memory is bounded by one model's size."""
    sums = defaultdict(partial(np.zeros, _BLOCK_SIZE))
    for batch in batches:
        deltas = to_flat(batch["change"], np.dtype(np.float32))[0].reshape(
            -1, _BLOCK_SIZE
        )
        counts = batch["n_tokens"].to_numpy().astype(np.float64)
        for block, count, delta in zip(
            batch["block"].to_pylist(), counts, deltas, strict=True
        ):
            sums[block] += count * delta
    if sums:
        yield {
            "block": list(sums),
            "change": _pack_weight_blocks(np.vstack(list(sums.values()))),
        }


def _pack_weight_blocks(blocks: np.ndarray) -> pa.Array:
    return from_flat(blocks.ravel(), np.arange(0, blocks.size + 1, _BLOCK_SIZE))


def _weights_to_blocks(weights: Weights) -> np.ndarray:
    flat = np.concatenate([values.ravel() for values in weights.values()])
    return np.pad(flat, (0, -len(flat) % _BLOCK_SIZE)).reshape(-1, _BLOCK_SIZE)


def _apply_mean_delta(weights: Weights, sums: pa.Table) -> Weights:
    block_ids = sums["block"].to_numpy()
    deltas = to_flat(sums["change"].combine_chunks(), np.dtype(np.float64))[0].reshape(
        -1, _BLOCK_SIZE
    )
    is_count = block_ids == _TOKEN_COUNT_BLOCK
    updated = _weights_to_blocks(weights)
    updated[block_ids[~is_count]] += deltas[~is_count] / max(
        deltas[is_count, 0].sum(), 1
    )
    *tensors, _padding = np.split(
        updated.ravel(), np.cumsum([w.size for w in weights.values()])
    )
    named_tensors = zip(weights, tensors, strict=True)
    return {name: tensor.reshape(weights[name].shape) for name, tensor in named_tensors}
