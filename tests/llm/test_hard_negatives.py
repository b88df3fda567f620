"""Test Strassen multiplication, top-k heaps and hard negative mining against brute force."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from chaincrew.llm import grid
from chaincrew.llm.hard_negatives import labelled_vectors, mine_hard_negatives
from chaincrew.llm.heaps import TopKHeaps
from chaincrew.llm.queries import mine_sampled_hard_negatives
from chaincrew.llm.strassen import strassen_product
from tests.llm.samples import COLLIDING_COLUMN_NAMES, bag

EMBEDDINGS_SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force(rows, anchors, n_positives=5, n_negatives=5, window=(80, 100)):
    """Mine hard negatives exhaustively. ``rows`` maps each id to (label, integer vector)."""
    triplets = Counter()
    for anchor in anchors:
        label, query = rows[anchor]
        scores = {
            key: math.sumprod(query[: len(v)], v[: len(query)])
            for key, (_, v) in rows.items()
        }
        ranked = sorted(rows.keys() - {anchor}, key=lambda key: (-scores[key], key))
        negatives = [key for key in ranked if rows[key][0] != label]
        for positive in [key for key in ranked if rows[key][0] == label][:n_positives]:
            low, high = (percent * scores[positive] for percent in window)
            hard_negatives = [
                key for key in negatives if low <= 100 * scores[key] <= high
            ]
            for rank, key in enumerate(hard_negatives[:n_negatives], 1):
                triplets[
                    anchor, positive, rank, key, scores[positive], scores[key]
                ] += 1
    return triplets


def quantize_vector(vector):
    return [math.floor(256 * x) for x in vector]


@given(
    st.tuples(*[st.integers(0, 19)] * 3),
    st.integers(2, 5),
    st.sampled_from([9, 2**63 - 1]),
)
def test_strassen_matches_matmul_for_any_shape(shape, leaf_size, max_value):
    rng = np.random.default_rng(shape)
    left, right = (
        rng.integers(-max_value, max_value, size) for size in (shape[:2], shape[1:])
    )
    assert np.array_equal(strassen_product(left, right, leaf_size), left @ right)


def test_strassen_uses_seven_multiplications_per_level(monkeypatch):
    shapes = []
    monkeypatch.setattr(
        np, "einsum", lambda _, a, b: shapes.append((a.shape, b.shape)) or a @ b
    )
    strassen_product(np.ones((510, 64), np.int64), np.ones((64, 97), np.int64))
    assert shapes == [((128, 16), (16, 25))] * 49


_ENTRIES = st.tuples(st.integers(0, 2), st.integers(-3, 3), st.integers(-99, 99))


@given(st.lists(st.lists(_ENTRIES, max_size=12), max_size=6), st.integers(1, 8))
def test_merged_heaps_keep_top_k_for_any_insertion_order(batches, k):
    partial_heaps = [TopKHeaps(3, k), TopKHeaps(3, k)]
    merged = TopKHeaps(3, k)
    for i, batch in enumerate(batches):
        partial_heaps[i % 2].push(*np.array(batch, np.int64).reshape(-1, 3).T)
    for heaps in partial_heaps:
        merged.push(*heaps.entries())
    ranked = sorted(sum(batches, []), key=lambda entry: (-entry[1], entry[2]))
    expected = [
        entry for heap in range(3) for entry in [e for e in ranked if e[0] == heap][:k]
    ]
    assert sorted(zip(*merged.entries(), strict=True)) == sorted(expected)


def test_matches_brute_force_on_sample_data(spark, samples):
    embeddings = spark.read.parquet(str(samples / "sf0.1/embeddings.parquet"))
    rows = {
        row.vec_id: (row.label, quantize_vector(row.embedding))
        for row in embeddings.collect()
    }
    expected = brute_force(rows, [key for key in rows if key % 100 == 0])
    assert expected and bag(mine_sampled_hard_negatives(embeddings)) == expected


@pytest.mark.parametrize(
    ("counts", "window"), [((5, 5), (80, 100)), ((9, 2), (35, 90))]
)
def test_handles_ties_and_label_skew_across_blocks_and_tiles(
    spread_out, monkeypatch, counts, window
):
    monkeypatch.setattr(grid, "_MOST_PAIRS", 4000)
    rng = np.random.default_rng(0)
    values = rng.integers(-1, 2, (300, 37))
    labels = rng.integers(-9, 30, 300)
    values[::3], values[1], labels[::2] = values[0], 0, 7
    rows = dict(enumerate(zip(labels.tolist(), values.tolist(), strict=True), -20))
    vectors = spread_out.createDataFrame(
        [(key, *row) for key, row in rows.items()],
        "vec_id long, label long, vector array<long>",
    )
    anchors = vectors.filter("vec_id < 80")
    actual_df = mine_hard_negatives(
        anchors, vectors, *counts, window, anchor_block=45, tile=33
    )
    assert bag(actual_df) == brute_force(rows, range(-20, 80), *counts, window)


def test_handles_edge_case_rows(spark):
    valid = {
        1: (0, [1.0, -0.0001]),
        2: (0, [3e9]),
        3: (1, [2.9e9, 1.0, 0.0]),
        4: (0, []),
        5: (1, [0.0, 0.0, 1e30]),
        6: (0, [-1.0]),
        7: (1, [-1.0]),
        8: (2, [1e30]),
        9: (0, [-1e30]),
    }
    invalid = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf]]
    rows = [(key, *row) for key, row in valid.items()] * 2 + [(1, 5, [9.0])]
    rows += [
        (None, 1, [1.0]),
        (10, None, [1.0]),
        *[(n, 1, v) for n, v in enumerate(invalid, 20)],
    ]
    extras = dict.fromkeys({*COLLIDING_COLUMN_NAMES} - {"label", "vector"}, lit("mine"))
    vectors = labelled_vectors(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).withColumns(extras)
    )
    expected = brute_force(
        {key: (label, quantize_vector(v)) for key, (label, v) in valid.items()}, [1, 4]
    )
    actual_df = mine_hard_negatives(
        vectors.filter("vec_id IN (1, 4)").withColumns(extras), vectors
    )
    assert bag(actual_df) == expected and len(expected) > 10


def test_raises_on_output_score_overflow(spark):
    rows = [(0, 0, [1e9]), (1, 0, [1e9]), (2, 1, [1e9])]
    with pytest.raises(Exception, match="vectors 0 and 1 does not fit"):
        mine_sampled_hard_negatives(
            spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
        ).collect()


@pytest.mark.parametrize("labels", [[], [0], [0, 0], [0, 1]])
def test_returns_no_rows_when_positive_or_negative_is_missing(spark, labels):
    rows = [(key, label, [1.0]) for key, label in enumerate(labels)]
    assert (
        mine_sampled_hard_negatives(
            spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
