"""Vectorized sentence splitting, tokenization and 64-bit word hashing for batches of texts."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaincrew.llm.arrays import from_flat, chunk_slices, splitmix64, to_flat

# Default chunk size. Intermediate arrays are tens of times larger than the input text.
PIECE_BYTES = 1 << 21

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


IS_WHITESPACE = byte_lookup_table(b" \t\n\v\f\r")
_IS_ALPHANUMERIC = byte_lookup_table(
    bytes(b for b in range(256) if b > 0x7F or chr(b).isalnum())
)
_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")


@dataclass
class Words:
    """Tokenized texts, stored as offsets into a flat byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds the word offsets of each text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, preserving case and punctuation."""
        return cls._runs(texts, ~IS_WHITESPACE)

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase runs of letters and digits."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
        return cls._runs(pc.utf8_lower(cleaned), _IS_ALPHANUMERIC)

    @classmethod
    def _runs(cls, texts: pa.Array, is_word_byte: np.ndarray) -> "Words":
        data, offsets = to_flat(texts)
        in_word = is_word_byte.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a polynomial hash of each word, or of its first ``stem_bytes`` bytes."""
        ends = (
            self.ends
            if stem_bytes is None
            else np.minimum(self.ends, self.starts + stem_bytes)
        )
        sums, shifts = self._polynomial
        return splitmix64(
            (sums[ends] - sums[self.starts]) * shifts + np.uint64(stem_bytes or 0)
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of the hash terms, and the factors that shift each word to position 0."""
        shifts = np.cumprod(np.full(len(self.data), _HASH_BASE_INVERSE, np.uint64))[
            self.starts
        ]
        sums = np.full(len(self.data) + 1, _HASH_BASE, np.uint64)
        np.cumprod(sums, out=sums)
        sums[1:] *= self.data + np.uint16(1)
        return np.cumsum(sums, out=sums), shifts


def iter_text_chunks(
    texts: pa.Array,
    max_bytes: int | None = None,
    separator: re.Pattern = _WHITESPACE_PATTERN,
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield ``(source text indices, chunks)`` in order, in batches of about ``max_bytes``.

    Longer texts are split, without copying, at the start of a ``separator`` match. Words are never
    split.
    """
    max_bytes, (data, offsets), split_points = (
        max_bytes or PIECE_BYTES,
        to_flat(texts),
        [],
    )
    if len(data) <= max_bytes:
        yield np.arange(len(texts)), texts
        return
    for text_idx in np.flatnonzero(np.diff(offsets) > max_bytes):
        pos, end = offsets[text_idx : text_idx + 2].tolist()
        while match := separator.search(data, pos + max_bytes, end):
            split_points.append(pos := match.start())
    insert_at = np.searchsorted(offsets, split_points)
    text_indices = np.insert(np.arange(len(texts)), insert_at, insert_at - 1)
    chunks = from_flat(
        data, np.insert(offsets, insert_at, split_points), pa.large_string()
    )
    yield from (
        (text_indices[batch], chunks[batch])
        for batch in chunk_slices(chunks, max_bytes)
    )


def collapse_whitespace(texts: pa.Array) -> pa.Array:
    """Return the texts as UTF-8, with each run of ASCII whitespace replaced by a single space."""
    data, offsets = to_flat(texts)
    data = np.where(data - np.uint8(0x09) < 5, np.uint8(0x20), data)
    is_space = data == 0x20
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = is_space[1:] & is_space[:-1]
    is_repeat[offsets] = False
    dropped = np.flatnonzero(is_repeat)
    return from_flat(
        np.delete(data, dropped), offsets - np.searchsorted(dropped, offsets)
    )


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all sentences and the sentence offsets of each text.

    A sentence ends with a newline, or with the whitespace after terminal punctuation. Concatenating
    a text's sentences reproduces the text exactly.
    """
    data, offsets = to_flat(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_terminator = (data == ord(".")) | (data == ord("?")) | (data == ord("!"))
    is_boundary[2:] |= is_terminator[:-1] & (data[1:] <= ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_flat(data, boundaries, pa.large_string()), np.searchsorted(
        boundaries, offsets
    )
