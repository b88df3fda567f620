"""Order-preserving sequence packing that minimizes padding and truncation.

A sequence can end at a document boundary at no cost, or at a sentence boundary for a penalty.
Dynamic programming selects the cuts that minimize padding plus penalties. The best previous cut is
a sliding-window minimum, so a monotonic queue makes each step amortized constant time.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from chaincrew.llm.arrays import (
    lengths_to_offsets,
    from_flat,
    item_row_indices,
    item_positions,
)
from chaincrew.llm.corpus import select_texts
from chaincrew.llm.tasks import map_partitions, release_unused_memory
from chaincrew.llm.tokenizing import ENCODING_CHUNK_BYTES, JsonTokenizer

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and the penalties for splitting a document, measured in padding tokens.

    A sentence can also be split every ``grain`` tokens at a high penalty, so that any text can be
    packed. Cuts are optimized within a buffer of about ``stretch_tokens`` tokens, which bounds task
    memory and wastes less than one sequence per buffer.
    """

    capacity: int = 4096
    sentence_penalty: int = 32
    truncation_penalty: int = 256
    grain: int = 64
    stretch_tokens: int = 1 << 22


class _EncodedChunk(NamedTuple):
    """A chunk of tokenized documents whose ``ids`` begin at offset ``start`` in the buffer."""

    start: int
    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer: JsonTokenizer,
    end_id: int,
    rules: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its token ``ids``.

    ``start``, ``length`` and ``doc_tokens`` locate the piece in its document, which is terminated
    by ``end_id``; ``sequence_id`` and ``offset`` locate it in a sequence. Sequence ids increase
    with ``doc_id`` but are not consecutive, because each range partition assigns its own.

    A null or empty text produces a single one-token piece, and a long text spans multiple
    sequences. Every row is packed, including duplicates. Null ids sort last, and ties are broken by
    a hash of the text.
    """
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    pack = partial(_pack_partition, tokenizer_bc, end_id, rules)
    return map_partitions(
        sorted_docs, pack, _PIECE_SCHEMA, portion_bytes=ENCODING_CHUNK_BYTES
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the minimum-cost path from the first position to the last, in steps up to ``capacity``.

    Every token is packed regardless of the cuts, so padding depends only on the number of
    sequences. Each step therefore costs ``capacity`` plus the penalty of the cut it ends at.
    """
    predecessors = [0] * len(positions)
    # Monotonic queue of (cost, position, index) for candidate predecessors, lowest cost first.
    queue = deque([(0, positions[0], 0)])
    for cut in range(1, len(positions)):
        position = positions[cut]
        while queue[0][1] < position - capacity:
            queue.popleft()
        cost, _, predecessors[cut] = queue[0]
        cost += capacity + penalties[cut]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, cut))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


def find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, rules: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the sorted positions where a sequence may end, and their penalties."""
    boundaries = np.sort(np.concatenate([doc_bounds, sentence_ends]))
    stride = min(rules.grain, rules.capacity)
    forced_offsets = lengths_to_offsets(
        np.maximum(np.diff(boundaries) - 1, 0) // stride
    )
    forced_cuts = boundaries[item_row_indices(forced_offsets)] + stride * (
        item_positions(forced_offsets) + 1
    )
    cuts_by_type = [doc_bounds, sentence_ends, forced_cuts]
    penalties = np.repeat(
        [0, rules.sentence_penalty, rules.truncation_penalty], [*map(len, cuts_by_type)]
    )
    positions, first_index = np.unique(np.concatenate(cuts_by_type), return_index=True)
    return positions.tolist(), penalties[first_index].tolist()


def _pack_partition(
    shared: Broadcast,
    end_id: int,
    rules: PackingConfig,
    parts: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    tokenizer = shared.value
    is_sentence_end = np.zeros(max(tokenizer.n_ids, end_id + 1), bool)
    is_sentence_end[tokenizer.sentence_ends] = True
    next_sequence_id = TaskContext.get().partitionId() << 32
    release_unused_memory()
    while buffer := _read_next_stretch(parts, tokenizer, end_id, rules.stretch_tokens):
        cuts = _compute_cuts(buffer, is_sentence_end, end_id, rules)
        yield from _emit_pieces(buffer, cuts, next_sequence_id)
        next_sequence_id += len(cuts) - 1
        release_unused_memory()


def _read_next_stretch(
    parts: Iterator[pa.RecordBatch],
    tokenizer: JsonTokenizer,
    end_id: int,
    n_tokens: int,
) -> deque[_EncodedChunk]:
    """Buffer about ``n_tokens`` tokens of whole documents. Empty once the input is exhausted."""
    buffer, start = deque(), 0
    for chunk in parts:
        ids, offsets = tokenizer.encode_documents(chunk["text"], end_id)
        # Copy the document ids so that the source batch and its texts can be freed.
        buffer.append(
            _EncodedChunk(start, pa.concat_arrays([chunk["doc_id"]]), ids, offsets)
        )
        start += len(ids)
        if start >= n_tokens:
            break
    return buffer


def _compute_cuts(
    buffer: deque[_EncodedChunk],
    is_sentence_end: np.ndarray,
    end_id: int,
    rules: PackingConfig,
) -> np.ndarray:
    """Return the buffer's sequence boundaries. ``is_sentence_end`` is indexed by token id."""
    doc_bounds, sentence_ends = [[0]], []
    for start, _, ids, offsets in buffer:
        doc_bounds.append(start + offsets[1:])
        # Do not cut between a document's last sentence and its end token.
        sentence_ends.append(
            start + 1 + np.flatnonzero(is_sentence_end[ids[:-1]] & (ids[1:] != end_id))
        )
    candidates = find_candidate_cuts(
        np.concatenate(doc_bounds), np.concatenate(sentence_ends), rules
    )
    return np.array(find_optimal_cuts(*candidates, rules.capacity))


def _emit_pieces(
    buffer: deque[_EncodedChunk], cuts: np.ndarray, first_sequence_id: int
) -> Iterator[dict]:
    """Yield document pieces, draining the buffer chunk by chunk so tokens are never held twice."""
    while buffer:
        start, doc_ids, ids, doc_offsets = buffer.popleft()
        local_cuts = cuts - start
        piece_offsets = np.union1d(local_cuts.clip(0, len(ids)), doc_offsets)
        starts = piece_offsets[:-1]
        doc_index = np.searchsorted(doc_offsets, starts, "right") - 1
        sequence_index = np.searchsorted(local_cuts, starts, "right") - 1
        yield {
            "doc_id": doc_ids.take(doc_index),
            "start": starts - doc_offsets[doc_index],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_index],
            "sequence_id": first_sequence_id + sequence_index,
            "offset": starts - local_cuts[sequence_index],
            "ids": from_flat(ids, piece_offsets),
        }
