"""Tokenize texts efficiently by encoding each distinct word only once.

Subword tokenizers pre-tokenize a text, and no token crosses a pre-tokenization boundary. A text can
therefore be split at guaranteed boundaries and encoded word by word. Encoders are meant to be
broadcast, so that a worker reuses its word cache across tasks and frees it when the job ends.
"""

import os
import re
import string
from abc import ABC, abstractmethod
from functools import cached_property, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chaincrew.llm.arrays import (
    TOKEN_DTYPE,
    lengths_to_offsets,
    from_flat,
    splitmix64,
    to_flat,
)
from chaincrew.llm.words import iter_text_chunks
from chaincrew.sources import files

# Larger chunks contain a higher share of duplicate words.
ENCODING_CHUNK_BYTES = 1 << 21

# Longer texts are encoded in chunks, split at a subset of the ``find_word_offsets`` boundaries.
_PIECE_BYTES = 1 << 22
_PIECE_END = re.compile(rb"(?<=[!-\xff])(?<!\xc2.)(?<![\xe1-\xe3]..)[ \n]", re.S)
_REMEMBERED_WORDS = 1_250_000
# Cache key size. A word is cached only if its bytes and its length fit in the key.
_KEY_BYTES = 24
_KEY_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(0xFF)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
# Covers every kind of word boundary, to check that a tokenizer splits at all of them.
_PROBE_TEXT = "It's  one, two.three.\n\nFour é, 5.6\tend. \n x,y ... Done.\n"
_PROBE_TEXT += " ".join(f"a{sign}b é{sign}{sign}" for sign in string.punctuation)


def read_vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from a folder or URI, which defaults to ``$TOKENIZER_DIR``."""
    path = f"{folder or os.environ['TOKENIZER_DIR']}/{name}"
    content = files.read_text_file(
        spark, path if ":/" in path else f"file:{os.path.abspath(path)}"
    )
    if not content:
        raise FileNotFoundError(f"No tokenizer at {path}")
    return content


def find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries in UTF-8 texts.

    Texts are split where whitespace begins, and between a Latin letter and ASCII punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # The previous character may be non-ASCII whitespace if it has one of these lead bytes.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) > 2
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # All characters with this lead byte are letters, except × and ÷.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_boundary[1:-1] |= is_letter[:-1] & _IS_PUNCTUATION.take(data[1:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _WordCache:
    """Fixed-size hash table mapping short words to token ids, with vectorized lookups.

    Each word hashes to two slots. Slots can collide, so a hit is verified against the full key.
    """

    def __init__(self, capacity: int) -> None:
        self._slots = np.zeros(3 * capacity, np.int32)
        self._keys = np.zeros((capacity, _KEY_BYTES // 8), np.uint64)
        self._ids = np.empty(8 * capacity, TOKEN_DTYPE)
        self._bounds = np.zeros(capacity + 1, np.int64)
        # Entry 0 is an empty sentinel for cache misses.
        self._size = 1

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of cache misses and each word's token ids (empty for a miss)."""
        keys, slots = self._locate(words)
        entries = np.zeros(len(words), np.int32)
        misses = np.arange(len(words))
        for probe_slots in slots:
            candidates = self._slots.take(probe_slots.take(misses))
            key_diffs = self._keys.take(candidates, axis=0) ^ keys.take(misses, axis=0)
            is_hit = (reduce(np.bitwise_or, key_diffs.T) == 0) & (
                candidates < self._size
            )
            entries[misses[is_hit]], misses = candidates[is_hit], misses[~is_hit]
        return misses, from_flat(self._ids, self._bounds[: self._size + 1]).take(
            entries
        )

    def add(self, words: pa.Array, encoded: pa.Array) -> None:
        """Cache new words as capacity allows, skipping those too long for a key."""
        fits_key = np.diff(to_flat(words)[1]) < _KEY_BYTES
        ids, offsets = to_flat(encoded.filter(fits_key), TOKEN_DTYPE)
        # Frequent words tend to be cached early, so evict the newest entries.
        if self._room(offsets) < len(offsets) - 1:
            self._size -= self._size // 4
        start, count = self._size, self._room(offsets)
        keys, slots = self._locate(words.filter(fits_key)[:count])
        self._size += count
        self._keys[start : self._size] = keys
        self._bounds[start : self._size + 1] = (
            self._bounds[start] + offsets[: count + 1]
        )
        self._ids[self._bounds[start] : self._bounds[self._size]] = ids[
            : offsets[count]
        ]
        slot_entries = self._slots[slots]
        slot_choice = np.where(slot_entries == 0, len(self._keys), slot_entries).argmax(
            axis=0
        )
        self._slots[np.choose(slot_choice, slots)] = np.arange(start, self._size)

    def _room(self, offsets: np.ndarray) -> int:
        max_words = (
            np.searchsorted(offsets, len(self._ids) - self._bounds[self._size], "right")
            - 1
        )
        return min(int(max_words), len(self._keys) - self._size)

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_flat(words)
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
        keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[
            offsets[:-1]
        ]
        keys &= _KEY_MASKS.take(lengths, axis=0)
        keys[:, -1] = lengths
        keys = keys.view(np.uint64)
        hashes = reduce(lambda acc, x: splitmix64(acc ^ x), keys.T, np.uint64(0))
        return keys, hashes.view(np.uint32).reshape(-1, 2).T % np.uint32(
            len(self._slots)
        )


class WordEncoder(ABC):
    """Base class that encodes texts word by word using a bounded word cache."""

    @abstractmethod
    def encode_each(self, texts: list[str]) -> pa.Array:
        """Return the token ids of each text without using the cache."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        ids, lengths = [], np.zeros(len(texts), np.int64)
        for text_indices, chunks in iter_text_chunks(texts, _PIECE_BYTES, _PIECE_END):
            chunk_token_ids, offsets = self._encode_pieces(chunks)
            ids.append(chunk_token_ids)
            np.add.at(lengths, text_indices, np.diff(offsets))
        return from_flat(np.concatenate(ids), lengths_to_offsets(lengths))

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` appended to each text, and the text offsets."""
        ids, offsets = to_flat(self.encode(texts), TOKEN_DTYPE)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_flat(texts)
        word_offsets = find_word_offsets(data, text_offsets)
        words = from_flat(data, word_offsets).dictionary_encode()
        misses, cached_ids = self._table.find(words.dictionary)
        new_words = words.dictionary.take(misses)
        word_bytes = new_words.to_numpy(zero_copy_only=False)
        new_ids = self.encode_each(
            [word.decode(errors="replace") for word in word_bytes]
        )
        self._table.add(new_words, new_ids)
        rows = np.arange(len(cached_ids))
        rows[misses] = len(cached_ids) + np.arange(len(misses))
        encoded = pa.concat_arrays([cached_ids, new_ids]).take(
            rows.take(words.indices.to_numpy())
        )
        ids, token_offsets = to_flat(encoded, TOKEN_DTYPE)
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    @cached_property
    def _table(self) -> _WordCache:
        return _WordCache(_REMEMBERED_WORDS)


class JsonTokenizer(WordEncoder):
    """Encoder backed by the ``tokenizers`` library. Special tokens are neither added nor parsed.

    Falls back to encoding whole texts if the tokenizer does not split at every word boundary.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def __reduce__(self):
        return JsonTokenizer, (self._definition,)

    @property
    def n_ids(self) -> int:
        """The vocabulary size."""
        return self._tokenizer.get_vocab_size()

    @cached_property
    def sentence_ends(self) -> np.ndarray:
        """The ids of the tokens that end in a period, question mark or exclamation mark."""
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        endings = tuple(mark + word_suffix for mark in ".?!")
        vocabulary = self._tokenizer.get_vocab()
        return np.array(
            [vocabulary[token] for token in vocabulary if token.endswith(endings)],
            TOKEN_DTYPE,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._splits_at_cuts:
            return super().encode(texts)
        return self.encode_each(texts.fill_null("").to_pylist())

    def encode_each(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return from_flat(
            np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE, offsets[-1]), offsets
        )

    @cached_property
    def _splits_at_cuts(self) -> bool:
        return (
            super()
            .encode(pa.array([_PROBE_TEXT]))
            .equals(self.encode_each([_PROBE_TEXT]))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
