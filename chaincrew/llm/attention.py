"""A small causal self-attention language model in NumPy, with manual backpropagation.

The input at each position is the sum of a token embedding and a hashed bigram embedding. A single
attention head with a learned relative position bias attends over a window of inputs, and a residual
connection produces the hidden state used to predict the next token. The output layer is a
hierarchical softmax (Morin and Bengio, 2005): each token is a path through an n-ary Huffman tree,
so its exact probability and gradient cost about two small softmaxes instead of one over the full
vocabulary.
"""

import heapq
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chaincrew.llm.arrays import (
    lengths_to_offsets,
    item_positions,
    row_sums,
    run_offsets,
    splitmix64,
)

# Weight matrices by name. Each has an AdaGrad accumulator of per-row squared gradients.
Weights = dict[str, np.ndarray]
# Sparse gradients by weight name, as (unique row indices, gradients of those rows).
Gradients = dict[str, tuple[np.ndarray, np.ndarray]]

_SQUARED_GRADIENTS_KEY = "{} squares"
_TRAIN_BATCH_WINDOWS = 768
# Weights are fixed during scoring, so larger batches can amortize the per-node overhead.
_SCORE_BATCH_WINDOWS = 1536
# Exponentials of logits up to this magnitude can be summed safely in float32.
_MAX_SAFE_LOGIT = 60
# Logit for unused branches. Kept finite because infinities can produce NaNs in a matmul.
_MASKED_LOGIT = -1e30


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters: embedding width, window size, branching factor and bigram buckets.

    The first ``overlap`` positions of a window are context only. ``width`` must be even.
    """

    width: int = 16
    window: int = 16
    overlap: int = 4
    branches: int = 32
    n_pairs: int = 1 << 16

    @property
    def stride(self) -> int:
        """Number of tokens predicted per window."""
        return self.window - self.overlap

    def n_nodes(self, vocab_size: int) -> int:
        """Return the number of internal tree nodes for the given vocabulary size."""
        return max(math.ceil((vocab_size - 1) / (self.branches - 1)), 1)


class HuffmanTree:
    """An n-ary Huffman tree for hierarchical softmax, built from smoothed token counts.

    Token paths are stored in the flat ``nodes`` and ``branches`` arrays, with offsets in
    ``bounds``. ``log_shares`` holds each branch's log prior; on their own, these reproduce the
    smoothed unigram distribution. Nodes are numbered by increasing weight, ending at the root, so
    nodes of equal depth are contiguous, with offsets in ``levels``. ``routes`` stores the same
    paths as fixed-length rows of global branch indices, right-padded with ``no_step``, plus an
    extra row for the padding token.
    """

    def __init__(self, counts: np.ndarray, arch: Architecture) -> None:
        vocab_size = len(counts)
        n_nodes = arch.n_nodes(len(counts))
        n_branches = arch.branches
        heap = sorted(zip((counts + 0.5).tolist(), range(vocab_size), strict=True))
        parent, branch = np.full((2, vocab_size + n_nodes), -1)
        self.log_shares = np.full((n_nodes, n_branches, 1), -np.inf, np.float32)
        for node in range(n_nodes):
            # The first node takes the remainder so that all later nodes are full.
            size = len(heap) - (n_nodes - 1 - node) * (n_branches - 1)
            smallest = [heapq.heappop(heap) for _ in range(size)]
            freqs, children = map(np.array, zip(*smallest, strict=True))
            parent[children], branch[children] = node, np.arange(size)
            self.log_shares[node, :size, 0] = np.log(freqs / freqs.sum())
            heapq.heappush(heap, (freqs.sum(), vocab_size + node))
        steps = []
        frontier = np.tile(np.arange(vocab_size), (2, 1))
        while (frontier := frontier[:, parent[frontier[1]] >= 0]).size:
            steps.append(frontier)
            frontier = np.stack([frontier[0], vocab_size + parent[frontier[1]]])
        ids, child = np.hstack(steps)
        child = child[np.argsort(ids, kind="stable")]
        self.nodes = parent[child].astype(np.min_scalar_type(n_nodes))
        self.branches = branch[child]
        self.bounds = lengths_to_offsets(np.bincount(ids, minlength=vocab_size))
        self.no_step = n_nodes * n_branches
        size, dtype = (vocab_size + 1, len(steps)), np.min_scalar_type(self.no_step)
        self.routes = np.full(size, self.no_step, dtype)
        self.routes[np.sort(ids), item_positions(self.bounds)] = (
            parent[child] * n_branches + self.branches
        )
        depths = np.zeros(n_nodes, int)
        for node in reversed(range(n_nodes - 1)):
            depths[node] = depths[parent[vocab_size + node]] + 1
        self.levels = run_offsets(depths)


def init_weights(vocab_size: int, arch: Architecture, seed: int = 0) -> Weights:
    """Initialize weights to match the unigram model, with an extra embedding row for padding."""
    rng = np.random.default_rng(seed)
    weights = {
        "embeddings": rng.normal(0, arch.width**-0.5, (vocab_size + 1, arch.width)),
        "pairs": np.zeros((arch.n_pairs, arch.width)),
        "branches": np.zeros((arch.n_nodes(vocab_size) * arch.branches, arch.width)),
        "query": np.zeros((arch.width, arch.width)),
        "value": np.linalg.qr(rng.normal(size=(arch.width, arch.width)))[0],
        "distances": np.zeros((1, arch.window)),
    }
    weights |= {
        _SQUARED_GRADIENTS_KEY.format(name): np.ones(len(rows))
        for name, rows in weights.items()
    }
    return {
        name: np.ascontiguousarray(values, np.float32)
        for name, values in weights.items()
    }


class _PathSteps(NamedTuple):
    """Hierarchical softmax results for all steps on a batch's target paths, grouped by node.

    ``runs`` holds the group offsets for ``nodes``. Each step is one row of ``states`` and one
    column of ``powers``, the exponentiated logits. Dividing by ``totals`` gives the softmax.
    """

    nodes: np.ndarray
    runs: np.ndarray
    targets: np.ndarray
    states: np.ndarray
    taken: np.ndarray
    powers: np.ndarray
    totals: np.ndarray
    chosen: np.ndarray


@dataclass
class AttentionModel:
    """A single-head attention language model.

    Documents are passed as flat ``ids`` and ``offsets``. Attention never crosses documents.
    """

    shape: Architecture
    tree: HuffmanTree
    weights: Weights

    @property
    def n_ids(self) -> int:
        """Vocabulary size, which is also the padding token id."""
        return len(self.tree.bounds) - 1

    def copy(self) -> "AttentionModel":
        """Return a copy of the model with independent weights."""
        # Unpickled arrays have a non-canonical dtype instance, which hits much slower NumPy paths.
        weights = {name: w.astype(w.dtype.type) for name, w in self.weights.items()}
        return AttentionModel(self.shape, self.tree, weights)

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Split documents into padded sliding windows of ``window + 2`` token ids.

        The last ``stride`` ids of each window are its targets. Each token is a target exactly once.
        """
        left_pad = self.shape.overlap + 2
        stride = self.shape.stride
        padded_offsets = lengths_to_offsets(
            (left_pad + np.diff(offsets) + stride - 1) // stride * stride
        )
        padded_ids = np.full(
            padded_offsets[-1] + left_pad, self.n_ids, np.min_scalar_type(self.n_ids)
        )
        for dest, (start, end) in zip(
            padded_offsets[:-1] + left_pad, pairwise(offsets), strict=True
        ):
            padded_ids[dest : dest + end - start] = ids[start:end]
        return sliding_window_view(padded_ids, self.shape.window + 2)[::stride]

    def pair_rows(self, ids: np.ndarray) -> np.ndarray:
        """Hash each bigram along the last axis to a row of the ``pairs`` embedding table."""
        bigrams = ids[..., :-1].astype(np.uint64) << np.uint64(32) | ids[
            ..., 1:
        ].astype(np.uint64)
        return (splitmix64(bigrams) >> np.uint64(32)).view(
            np.int64
        ) * self.shape.n_pairs >> 32

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 probability of each document."""
        windows = self.windows(ids, offsets)
        batch_size = _SCORE_BATCH_WINDOWS
        batches = (
            windows[start : start + batch_size]
            for start in range(0, len(windows), batch_size)
        )
        return -row_sums(
            np.concatenate(list(map(self._surprises, batches))), offsets
        ) / np.log(10)

    def learn(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Train in place for one epoch of mini-batch AdaGrad, using each token's full tree path."""
        windows = self.windows(ids, offsets)
        order = rng.permutation(len(windows))
        for start in range(0, len(order), _TRAIN_BATCH_WINDOWS):
            batch = windows[order[start : start + _TRAIN_BATCH_WINDOWS]]
            for name, (rows, gradient) in self.gradients(batch).items():
                accumulator = self.weights[_SQUARED_GRADIENTS_KEY.format(name)]
                accumulator[rows] = totals = accumulator.take(rows) + _row_dots(
                    gradient, gradient
                )
                gradient *= (-learning_rate / np.sqrt(totals))[:, None]
                _scatter_add(self.weights[name], rows, gradient)

    def gradients(self, windows: np.ndarray) -> Gradients:
        """Compute the gradients of the total negative log-likelihood of the windows' targets."""
        weights, arch = self.weights, self.shape
        rows, inputs, keys, residual, queries, attention, context, states = (
            self._forward(windows)
        )
        grad_states, grad_branches = self._path_gradients(windows, states)
        grad_context = (grad_states @ weights["value"].T.copy()).reshape(queries.shape)
        grad_scores = grad_context @ keys
        grad_scores -= _row_dots(grad_scores, attention)[..., None]
        grad_scores *= attention
        grad_queries = (grad_scores @ inputs).reshape(residual.shape)
        grad_inputs = attention.mT @ grad_context
        grad_inputs += grad_scores.mT @ queries
        grad_residual = grad_queries @ weights["query"].T.copy()
        grad_residual += grad_states
        grad_inputs[:, arch.overlap :] += grad_residual.reshape(queries.shape)
        grad_position_bias = np.bincount(
            np.abs(self._distances).ravel(),
            grad_scores.sum(axis=0).ravel(),
            arch.window,
        )
        return {
            name: _sum_by_row(indices, grad_inputs) for name, indices in rows.items()
        } | {
            "branches": grad_branches,
            "query": (np.arange(arch.width), residual.T @ grad_queries),
            "value": (np.arange(arch.width), context.T @ grad_states),
            "distances": (np.arange(1), grad_position_bias[None].astype(states.dtype)),
        }

    def _forward(self, windows: np.ndarray) -> tuple:
        """Run causal attention on a batch; return the activations and a hidden state per target."""
        weights, arch = self.weights, self.shape
        rows = {"embeddings": windows[:, 1:-1].astype(np.intp)}
        rows["pairs"] = self.pair_rows(windows[:, :-1])
        inputs = weights["embeddings"].take(rows["embeddings"], axis=0)
        inputs += weights["pairs"].take(rows["pairs"], axis=0)
        residual = inputs[:, arch.overlap :].reshape(-1, arch.width)
        queries = (residual @ weights["query"]).reshape(-1, arch.stride, arch.width)
        # Small matmuls are several times faster when the right operand is C-contiguous.
        keys = inputs.mT.copy()
        scores = queries @ keys
        scores += weights["distances"][0, np.abs(self._distances)]
        # Clipping prevents overflow in exp and is cheaper than subtracting each row's maximum.
        attention = np.exp(
            np.clip(scores, -_MAX_SAFE_LOGIT, _MAX_SAFE_LOGIT, out=scores), out=scores
        )
        attention *= self._causal_mask
        attention *= 1 / _sum_last_axis(attention)[..., None]
        context = (attention @ inputs).reshape(residual.shape)
        states = context @ weights["value"]
        states += residual
        return rows, inputs, keys, residual, queries, attention, context, states

    def _decide(self, windows: np.ndarray, states: np.ndarray) -> _PathSteps:
        """Evaluate the hierarchical softmax along the path of each non-padding target.

        Only the matmuls loop over nodes; everything else is vectorized across the batch.
        """
        paths = self.tree.routes.take(windows[:, -self.shape.stride :], axis=0)
        steps = np.flatnonzero(paths != self.tree.no_step)
        steps = steps.take(
            np.argsort(paths.take(steps) // self.shape.branches, kind="stable")
        )
        branches = paths.take(steps)
        targets = steps // paths.shape[-1]
        step_nodes = branches // self.shape.branches
        offsets = run_offsets(step_nodes)
        nodes = step_nodes[offsets[:-1]].astype(np.intp)
        label_indices = (branches - step_nodes * self.shape.branches).astype(
            np.intp
        ) * len(steps)
        label_indices += np.arange(len(steps))
        inputs = np.empty((len(states), self.shape.width + 1), states.dtype)
        inputs[:, :-1], inputs[:, -1] = states, 1
        step_inputs = inputs.take(targets, axis=0)
        # Extreme logits are rare, so only retry with max subtraction if the sums are out of range.
        for subtract_max in (False, True):
            logits = self._logits(nodes, offsets, step_inputs)
            if subtract_max:
                logits -= logits.max(axis=0)
            label_logits = logits.take(label_indices)
            with np.errstate(over="ignore"):
                sum_exp = np.exp(logits, out=logits).sum(axis=0)
            if (
                (math.exp(-_MAX_SAFE_LOGIT) < sum_exp)
                & (sum_exp < math.exp(_MAX_SAFE_LOGIT))
            ).all():
                break
        return _PathSteps(
            nodes,
            offsets,
            targets,
            step_inputs[:, :-1],
            label_indices,
            logits,
            sum_exp,
            label_logits,
        )

    def _logits(
        self, nodes: np.ndarray, offsets: np.ndarray, inputs: np.ndarray
    ) -> np.ndarray:
        """Compute branch logits, with one column per input state.

        Each input ends in a constant 1, so the log priors act as the bias term.
        """
        biases = np.maximum(self.tree.log_shares[nodes], _MASKED_LOGIT)
        node_weights = np.concatenate([self._by_node()[nodes], biases], axis=2)
        logits = np.empty((self.shape.branches, len(inputs)), inputs.dtype)
        for weight, (start, end) in zip(
            node_weights, pairwise(offsets.tolist()), strict=True
        ):
            np.matmul(weight, inputs[start:end].T, out=logits[:, start:end])
        return logits

    def _path_gradients(self, windows: np.ndarray, states: np.ndarray) -> tuple:
        """Return the hidden state gradients and the sparse gradient of the ``branches`` weights."""
        steps = self._decide(windows, states)
        n_branches = self.shape.branches
        grad_logits = np.multiply(steps.powers, 1 / steps.totals, out=steps.powers)
        grad_logits.reshape(-1)[steps.taken] -= 1
        node_weights = self._by_node()[steps.nodes]
        grad_steps = np.empty_like(steps.states)
        grad_branches = np.empty_like(node_weights)
        for i, (start, end) in enumerate(pairwise(steps.runs.tolist())):
            np.matmul(
                grad_logits[:, start:end].T, node_weights[i], out=grad_steps[start:end]
            )
            np.matmul(
                grad_logits[:, start:end], steps.states[start:end], out=grad_branches[i]
            )
        grad_states = np.zeros_like(states)
        # A path visits at most one node per level, so target indices are unique within a level.
        for start, end in pairwise(
            steps.runs[np.searchsorted(steps.nodes, self.tree.levels)]
        ):
            _scatter_add(grad_states, steps.targets[start:end], grad_steps[start:end])
        rows = steps.nodes[:, None] * n_branches + np.arange(n_branches)
        return grad_states, (rows.ravel(), grad_branches.reshape(-1, self.shape.width))

    def _surprises(self, windows: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood, in nats, of each non-padding target."""
        states = self._forward(windows)[-1]
        steps = self._decide(windows, states)
        nll = np.bincount(
            steps.targets, np.log(steps.totals) - steps.chosen, len(states)
        )
        return nll[windows[:, -self.shape.stride :].ravel() != self.n_ids]

    def _by_node(self) -> np.ndarray:
        return self.weights["branches"].reshape(
            -1, self.shape.branches, self.shape.width
        )

    @cached_property
    def _distances(self) -> np.ndarray:
        positions = np.arange(self.shape.window)
        return positions[self.shape.overlap :, None] - positions

    @cached_property
    def _causal_mask(self) -> np.ndarray:
        return (self._distances >= 0).astype(np.float32)


def _sum_last_axis(values: np.ndarray) -> np.ndarray:
    # For short rows, a matmul is several times faster than a sum reduction.
    flat = values.reshape(-1, values.shape[-1])
    return (flat @ np.ones(flat.shape[1], flat.dtype)).reshape(values.shape[:-1])


def _row_dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _sum_last_axis(a * b)


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group ``values`` by row index and return the unique indices with their sums."""
    is_used = np.zeros(rows.max() + 1, bool)
    is_used[rows] = True
    unique_rows = np.flatnonzero(is_used)
    row_to_group = np.empty(len(is_used), np.intp)
    row_to_group[unique_rows] = np.arange(len(unique_rows))
    # np.add.at is only fast in 1-D, and a complex view adds two floats at the cost of one.
    packed = values.view(np.result_type(values, np.complex64))
    sums = np.zeros((len(unique_rows), packed.shape[-1]), packed.dtype)
    flat_indices = (
        np.arange(sums.size).reshape(sums.shape).take(row_to_group.take(rows), axis=0)
    )
    np.add.at(sums.reshape(-1), flat_indices.ravel(), packed.ravel())
    return unique_rows, sums.view(values.dtype)


def _scatter_add(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Apply ``table[rows] += updates`` several times faster by copying each row as one element."""
    row_dtype = np.dtype((np.void, table.shape[1] * table.itemsize))
    table.view(row_dtype).put(
        rows, (table.take(rows, axis=0) + updates).view(row_dtype)
    )
