"""Tests for exact shard sizes, contiguous slots and shuffle uniformity."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from chaincrew.llm.queries import document_shards
from chaincrew.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
)
from tests.llm.samples import EDGE_CASE_ROWS, bag, documents, write_corpus


def expected_shard_slots(n_rows, n_shards):
    return Counter((row % n_shards, row // n_shards) for row in range(n_rows))


@pytest.mark.parametrize(
    ("rows", "n_shards"), [(EDGE_CASE_ROWS, 3), (EDGE_CASE_ROWS[:2], 8), ([], 8)]
)
def test_sharding_preserves_edge_case_rows(spark, rows, n_shards):
    docs = documents(spark, rows, clashing=True)
    sharded = shuffle_into_shards(docs.selectExpr("*", "'old' AS shard"), n_shards)
    assert bag(sharded, *docs.columns) == bag(docs)
    assert bag(sharded, "shard", "slot") == expected_shard_slots(len(rows), n_shards)


def test_shuffle_is_uniform_and_reproducible(spread_out):
    df = spread_out.range(0, 8003, numPartitions=5)
    first, rerun, reseeded = (
        shuffle_into_shards(df, 8, seed).toPandas() for seed in (1, 1, 2)
    )
    assert Counter(zip(first.shard, first.slot, strict=True)) == expected_shard_slots(
        8003, 8
    )
    first, rerun, reseeded = (
        pdf.sort_values(["shard", "slot"]).id.to_numpy()
        for pdf in (first, rerun, reseeded)
    )
    assert (first == rerun).all() and (first == reseeded).mean() < 0.01
    assert abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.04
    counts, _, _ = np.histogram2d(first, np.arange(8003), bins=16)
    # Two-sided chi-square test with 225 degrees of freedom: reject skewed or overly even counts.
    assert 150 < ((counts - counts.mean()) ** 2 / counts.mean()).sum() < 310


def test_communication_matrix_has_exact_marginals_for_billions_of_rows():
    sizes = [7_000_000_000, 0, 3, 2_000_000_002]
    matrix = sample_communication_matrix(sizes, 4, seed=0)
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sizes
    assert matrix.sum(axis=0).tolist() == [2_250_000_002] + [2_250_000_001] * 3


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    observed = (
        np.bincount([sample_hypergeometric(rng, 6, 9, 11) for _ in range(10_000)])
        / 10_000
    )
    expected = [
        math.comb(6, k) * math.comb(9, 11 - k) / math.comb(15, 11) for k in range(7)
    ]
    assert observed == pytest.approx(expected, abs=0.015)


def test_document_shards_reports_sizes_without_python_workers(spark, tmp_path):
    shards = document_shards(
        spark, write_corpus(tmp_path, [(1, "é", 1, 0), (2, None, 1, 0)])
    )
    columns = ("doc_id", "size", "text_crc32", "law", "grown_shard")
    assert set(bag(shards, *columns)) == {
        (1, 3, 235179326, "rows", None),
        (2, 1, 0, "rows", None),
    }
    plan = shards._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|SinglePartition", plan)
