"""Order MinHash sketches of shingle sequences, and banded alignment to verify candidate pairs.

The similarity of two texts is the fraction of the longer text's words matched by their best
alignment. As in seeded alignment, a word can only match if it is part of a shingle found in both
texts, so common words in unrelated sentences do not contribute. An edit loses the edited word, plus
the few words between it and any nearby edit. Reordering text also lowers the similarity.
"""

from collections import defaultdict

import numpy as np

from chaincrew.llm.arrays import (
    lengths_to_offsets,
    item_row_indices,
    item_positions,
    run_offsets,
    splitmix64,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 1 << 18
# Number of alignment columns processed in parallel as the bits of one integer.
_STRIP = 8192


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each window of ``size`` word hashes. Shorter input, even empty, gives one shingle."""
    count = max(len(words) - size + 1, 1)
    hashes = np.zeros(count, np.uint64)
    for offset in range(min(size, len(words))):
        hashes += words[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return splitmix64(hashes)


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles unique by mixing each one's occurrence number into its hash."""
    if not len(positions := _duplicate_positions(shingles)):
        return shingles
    labels = splitmix64(
        item_positions(run_offsets(shingles[positions])).view(np.uint64)
    )
    labelled = shingles.copy()
    labelled[positions] ^= labels
    return labelled


def make_hash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each defining a different permutation of the 32-bit integers."""
    return (
        splitmix64(np.arange(1, count + 1, dtype=np.uint64) * _HASH_MULTIPLIER).astype(
            np.uint32
        )
        | 1
    )


def order_minhash_signatures(
    shingles: np.ndarray, multipliers: np.ndarray, n_minima: int
) -> np.ndarray:
    """Return one signature per hash function: its smallest labelled shingles, hashed in text order.

    Two sequences with Jaccard similarity ``j`` and their shared shingles in the same order agree on
    a given signature with probability about ``j ** n_minima`` (Marcais, DeBlasio, Pandey and
    Kingsford, 2019).
    """
    labelled = label_occurrences(shingles).astype(np.uint32) | 1
    n_minima = min(n_minima, len(labelled))
    batch_size = max(1, _HASH_BATCH_SIZE // len(labelled))
    minima = np.empty((len(multipliers), n_minima), np.intp)
    for start in range(0, len(multipliers), batch_size):
        permuted = multipliers[start : start + batch_size, None] * labelled
        rows = np.arange(len(permuted))
        for rank in range(n_minima):
            minima[start : start + batch_size, rank] = min_indices = permuted.argmin(
                axis=1
            )
            permuted[rows, min_indices] = 0xFFFFFFFF
    minima.sort()
    return splitmix64(
        shingles[minima] @ np.cumprod(np.full(n_minima, _HASH_MULTIPLIER)) + multipliers
    )


def min_required_matches(n_words, threshold: float):
    """Return the matches needed to meet the threshold when the longer text has ``n_words``."""
    return np.ceil(n_words * threshold - 1e-9)


def meets_alignment_threshold(
    a: np.ndarray, b: np.ndarray, size: int, threshold: float
) -> bool:
    """Return whether two texts of at least ``size`` word hashes meet the similarity threshold.

    The result is exact, and nearly all pairs are decided in linear time. Only texts that share most
    shingles in a different order need the widest band, which is quadratic and takes a few seconds
    for 160,000 words.
    """
    min_matches = int(min_required_matches(max(len(a), len(b)), threshold))
    if min_matches > min(len(a), len(b)):
        return False
    a, b = _words_in_shared_shingles(a, b, size)
    # Strip the common prefix and suffix, which always match.
    for _ in range(2):
        min_len = min(len(a), len(b))
        prefix_len = int(np.append(a[:min_len] == b[:min_len], False).argmin())
        a, b, min_matches = (
            a[prefix_len:][::-1],
            b[prefix_len:][::-1],
            min_matches - prefix_len,
        )
    a, b = sorted((a, b), key=len)
    if min_matches <= 0 or min_matches > len(a):
        return min_matches <= 0
    # A narrow band finds most true matches, but only the widest band can rule one out.
    max_slack = len(a) - min_matches
    slacks = sorted({min(max_slack, _STRIP // 8), max_slack})
    return any(count_banded_matches(a, b, slack) >= min_matches for slack in slacks)


def count_banded_matches(short: np.ndarray, long: np.ndarray, slack: int) -> int:
    """Count the matches of an alignment at least as good as any within ``slack`` of the main diagonals.

    The result is optimal if the best alignment leaves at most ``slack`` items of ``short``
    unmatched. Uses bit-parallel LCS (Hyyro, 2004): each strip of columns is one integer, advanced
    to the next row in a few operations, with addition carries propagated to the next strip.
    """
    carries = bytearray(len(short))
    for start in range(0, len(long), _STRIP):
        strip = long[start : start + _STRIP].tolist()
        match_masks = defaultdict(int)
        for column, item in enumerate(strip):
            match_masks[item] |= 1 << column
        width = len(strip)
        first_row = max(start - (len(long) - len(short)) - slack, 0)
        unmatched = full_mask = (1 << width) - 1
        for row, item in enumerate(
            short[first_row : start + width + slack].tolist(), first_row
        ):
            matching = unmatched & match_masks[item]
            total = unmatched + matching + carries[row]
            carries[row], unmatched = (
                total >> width,
                total & full_mask | unmatched ^ matching,
            )
    return carries.count(1)


class ShingleBitmapIndex:
    """Inverted index from each shingle to a bitmap of the texts that contain it."""

    def __init__(self, texts: list[np.ndarray], size: int) -> None:
        sequences = [hash_shingles(words, size) for words in texts]
        self._shingles, row = np.unique(np.concatenate(sequences), return_inverse=True)
        column, bit = np.divmod(
            item_row_indices(lengths_to_offsets(list(map(len, sequences)))), 64
        )
        self._size, self._bits = size, np.zeros(
            (len(self._shingles), column[-1] + 1), "<u8"
        )
        flat_indices = row * self._bits.shape[1] + column
        np.bitwise_or.at(
            self._bits.reshape(-1), flat_indices, np.uint64(1) << bit.view(np.uint64)
        )

    def n_seeded(self, words: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """For each text in ``text_indices``, count the ``words`` covered by a shingle it contains."""
        shingles = hash_shingles(words, self._size)
        row = np.searchsorted(self._shingles[:-1], shingles)
        columns, inverse = np.unique(text_indices // 64, return_inverse=True)
        shared = (
            self._bits[row[:, None], columns]
            * (self._shingles[row] == shingles)[:, None]
        )
        covered = _word_coverage_bits(shared, self._size).view(np.uint8)
        counts = np.unpackbits(covered, axis=1, bitorder="little").sum(
            axis=0, dtype=np.int32
        )
        return counts[64 * inverse + text_indices % 64]


def _duplicate_positions(sequence: np.ndarray) -> np.ndarray:
    """Return the positions of values that occur more than once, sorted by value, then position."""
    values = np.sort(sequence)
    values = values[1:][values[1:] == values[:-1]]
    positions = np.flatnonzero(_is_in(sequence, values) if len(values) else [])
    return positions[np.argsort(sequence[positions], kind="stable")]


def _words_in_shared_shingles(
    a: np.ndarray, b: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Filter each text to the words covered by a shingle that both texts contain."""
    hashes_a = hash_shingles(a, size)
    hashes_b = hash_shingles(b, size)
    return (
        a[_word_coverage_bits(_is_in(hashes_a, hashes_b), size)],
        b[_word_coverage_bits(_is_in(hashes_b, hashes_a), size)],
    )


def _word_coverage_bits(shingle_bits: np.ndarray, size: int) -> np.ndarray:
    """For each word, return the bitwise OR of the bits of all shingles that cover it."""
    word_bits = np.zeros(
        (len(shingle_bits) + size - 1, *shingle_bits.shape[1:]), shingle_bits.dtype
    )
    for offset in range(size):
        word_bits[offset : offset + len(shingle_bits)] |= shingle_bits
    return word_bits


def _is_in(items: np.ndarray, others: np.ndarray) -> np.ndarray:
    sorted_others = np.sort(others)
    found = np.empty(len(items), bool)
    for start in range(0, len(items), _HASH_BATCH_SIZE):
        batch = slice(start, start + _HASH_BATCH_SIZE)
        found[batch] = (
            sorted_others[np.searchsorted(sorted_others[:-1], items[batch])]
            == items[batch]
        )
    return found
