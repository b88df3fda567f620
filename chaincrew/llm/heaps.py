"""Vectorized top-k heaps of scored ids, backed by two NumPy arrays."""

import numpy as np

from chaincrew.llm.arrays import item_positions, run_offsets

_EMPTY_SCORE = np.iinfo(np.int64).min


class TopKHeaps:
    """Fixed-size binary heaps with the lowest-ranked entry at the root.

    Entries are ranked by score descending, then id ascending. The retained entries do not depend
    on insertion order, so per-partition heaps can be merged by taking the top k of their combined
    ``entries``.
    """

    def __init__(self, n_heaps: int, size: int) -> None:
        self._scores = np.full((n_heaps, size), _EMPTY_SCORE)
        self._ids = np.zeros((n_heaps, size), np.int64)

    @property
    def floors(self) -> np.ndarray:
        """The root score of each heap. Entries with a lower score are rejected."""
        return self._scores[:, 0]

    def push(self, heap_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Push each entry onto the heap given by ``heap_idx``. Heap indices may repeat."""
        eligible = np.flatnonzero(self._beat(scores, ids, heap_idx, 0))
        eligible = eligible[
            np.lexsort((ids[eligible], -scores[eligible], heap_idx[eligible]))
        ]
        ranks = item_positions(run_offsets(heap_idx[eligible]))
        for rank in range(min(self._scores.shape[1], ranks.max(initial=-1) + 1)):
            batch = eligible[ranks == rank]
            batch = batch[self._beat(scores[batch], ids[batch], heap_idx[batch], 0)]
            self._replace_roots(heap_idx[batch], scores[batch], ids[batch])

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap index, score and id of every retained entry."""
        filled = np.nonzero(self._scores != _EMPTY_SCORE)
        return filled[0], self._scores[filled], self._ids[filled]

    def _beat(
        self, scores: np.ndarray, ids: np.ndarray, *idx: np.ndarray | int
    ) -> np.ndarray:
        return (scores > self._scores[idx]) | (
            (scores == self._scores[idx]) & (ids < self._ids[idx])
        )

    def _replace_roots(
        self, heap_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Replace the root of each given heap and sift the new entry down."""
        last = self._scores.shape[1] - 1
        pos = np.zeros(len(heap_idx), np.intp)
        for _ in range((last + 1).bit_length() - 1):
            left = np.minimum(2 * pos + 1, last)
            right = np.minimum(2 * pos + 2, last)
            left_is_better = self._beat(
                self._scores[heap_idx, left], self._ids[heap_idx, left], heap_idx, right
            )
            worse_child = np.where(left_is_better, right, left)
            should_sift = (2 * pos < last) & self._beat(
                scores, ids, heap_idx, worse_child
            )
            next_pos = np.where(should_sift, worse_child, pos)
            for values in (self._scores, self._ids):
                values[heap_idx, pos] = values[heap_idx, next_pos]
            pos = next_pos
        self._scores[heap_idx, pos], self._ids[heap_idx, pos] = scores, ids
