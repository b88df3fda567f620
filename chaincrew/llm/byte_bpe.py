"""Vectorized byte-level BPE encoding and decoding.

Instead of repeatedly scanning each word for its best pair, the encoder stores the distinct words of
a chunk as a single linked list of tokens. An inverted index tracks the positions of each mergeable
pair. Merges are applied in rank order at all their positions, and only the two pairs adjacent to a
merged token are reindexed. Each task encodes its own chunks, so no text is shuffled.
"""

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from chaincrew.llm.arrays import (
    TOKEN_DTYPE,
    lengths_to_offsets,
    from_flat,
    item_positions,
    run_offsets,
    to_flat,
)
from chaincrew.llm.corpus import select_texts
from chaincrew.llm.tasks import map_chunks
from chaincrew.llm.tokenizing import WordEncoder

# Pre-tokenization pattern: contractions and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encoding a chunk takes one iteration per applicable merge, regardless of how many words use it.
_REPLAY_BYTES = 1 << 22
_NONE = -1


class ByteBpe(WordEncoder):
    """A byte-level BPE tokenizer loaded from a rank file (one Base64 token and rank per line).

    Ranks serve as both token ids and merge order. The vocabulary must include every single byte.
    """

    def __init__(self, rank_file: str) -> None:
        self._rank_file = rank_file

    def __reduce__(self):
        return ByteBpe, (self._rank_file,)

    def encode_each(self, texts: list[str]) -> pa.Array:
        matches = [SPLIT_PATTERN.findall(text) for text in texts]
        words = pa.array(
            list(chain.from_iterable(matches)), pa.large_binary()
        ).dictionary_encode()
        ids, word_offsets = to_flat(
            self._encode_words(words.dictionary).take(words.indices), TOKEN_DTYPE
        )
        return from_flat(
            ids,
            word_offsets[lengths_to_offsets([len(doc_words) for doc_words in matches])],
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row of token ids to bytes. Raises ``IndexError`` for an unknown id."""
        ids, row_offsets = to_flat(encoded, TOKEN_DTYPE)
        data, token_offsets = to_flat(self._tokens.take(ids))
        return from_flat(data, token_offsets[row_offsets])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # A word in the vocabulary encodes to a single token, even if no merge sequence produces it.
        vocab_ids = pc.index_in(words, self._tokens)
        single_tokens = from_flat(
            vocab_ids.fill_null(0).to_numpy().astype(TOKEN_DTYPE),
            np.arange(len(words) + 1),
        )
        return pc.if_else(
            vocab_ids.is_valid(), single_tokens, self._replay(*to_flat(words))
        )

    def _replay(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        tokens = self._byte_ids[data]
        next_pos = np.arange(1, len(data) + 1)
        prev_pos = np.arange(-1, len(data) - 1)
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = _NONE
        index = _PairIndex(len(data))

        def index_pairs(left: np.ndarray) -> None:
            index.put(left, self._merge_ranks(tokens[left], tokens[next_pos[left]]))

        index_pairs(np.flatnonzero(next_pos != _NONE))
        for rank, left in index.in_rank_order():
            left = _drop_overlapping_pairs(left, next_pos)
            right = next_pos[left]
            successors = next_pos[right]
            tokens[left], tokens[right], next_pos[left] = rank, _NONE, successors
            index.forget(left)
            index.forget(right)
            with_successor = left[successors != _NONE]
            prev_pos[next_pos[with_successor]] = with_successor
            predecessors = prev_pos[left]
            index_pairs(
                np.concatenate([predecessors[predecessors != _NONE], with_successor])
            )
        remaining = np.flatnonzero(tokens != _NONE)
        return from_flat(
            tokens[remaining].astype(TOKEN_DTYPE), np.searchsorted(remaining, offsets)
        )

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._merges
        return ranks[pairs.get_indexer(left << 32 | right)]

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = (line.rpartition(" ") for line in self._rank_file.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, _, rank in lines}

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self._ranks[bytes([byte])] for byte in range(256)], np.int64)

    @cached_property
    def _merges(self) -> tuple[pd.Index, np.ndarray]:
        """Mergeable token pairs and their ranks, with a trailing sentinel for lookup misses."""
        ranks = self._ranks
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return pd.Index(list(merges), dtype=np.int64), np.array(
            [*merges.values(), _NONE]
        )


class _PairIndex:
    """An inverted index from merge rank to the left-token positions of matching pairs."""

    def __init__(self, n_positions: int) -> None:
        self._current = np.full(n_positions, _NONE)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def put(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by their merge rank."""
        self._current[positions] = ranks
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        offsets = run_offsets(ranks).tolist()
        for rank, start, end in zip(
            ranks[offsets[:-1]].tolist(), offsets, offsets[1:], strict=False
        ):
            if rank in self._postings:
                self._postings[rank].append(positions[start:end])
            elif rank != _NONE:
                self._postings[rank] = [positions[start:end]]
                heapq.heappush(self._waiting, rank)

    def forget(self, positions: np.ndarray) -> None:
        """Lazily delete the entries at ``positions``; stale entries are skipped when popped."""
        self._current[positions] = _NONE

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop merges by rank with their sorted positions, including any added during iteration."""
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            positions = np.concatenate(self._postings.pop(rank))
            positions = np.sort(positions[self._current[positions] == rank])
            if len(positions):
                yield rank, positions[run_offsets(positions)[:-1]]


def _drop_overlapping_pairs(left: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in ``aaaa``), leftmost first."""
    is_disjoint = next_pos[left[:-1]] != left[1:]
    if is_disjoint.all():
        return left
    offsets = np.flatnonzero(np.concatenate([[True], is_disjoint, [True]]))
    return left[item_positions(offsets) % 2 == 0]


def encode_texts(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and ``ids``.

    Rows with a duplicate or null ``doc_id`` are kept. Null or empty text produces no tokens. No
    special tokens are added, and word length is unlimited.
    """
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": tokenizer_bc.value.encode(batch["text"]),
        }

    return map_chunks(
        select_texts(docs_df),
        encode,
        "doc_id long, ids binary",
        portion_bytes=_REPLAY_BYTES,
    )


def decode_ids(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and ``decoded`` bytes, which are empty for null ids."""
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batch: pa.RecordBatch) -> dict:
        ids = batch["ids"]
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "decoded": tokenizer_bc.value.decode(ids),
        }

    schema = "doc_id long, ids binary, decoded binary"
    return map_chunks(
        encoded_df.select("doc_id", "ids"), decode, schema, sized_by="ids"
    )
