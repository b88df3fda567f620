"""Tests for full-table queries against reference implementations and under executor loss."""

import hashlib
import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from chaincrew.llm import queries
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_query_matches_sql,
    bag,
    edited,
    write_corpus,
    prose,
    tokenizer_pair,
)
from tests.support import assert_rows_equal, losing_executor, tuples


@pytest.fixture(scope="module")
def built_dir(tmp_path_factory):
    texts = [text for _, text in EDGE_CASE_ROWS] + [prose(n % 30) for n in range(40)]
    rows = [
        (7 * n - 20, text, 1, 0)
        for n, text in enumerate([*texts, edited(prose(3), 0, 2)])
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows[::-1])


@pytest.fixture
def dirty_sample(samples):
    if not (samples / "odd").exists():
        pytest.skip("There is no sample with nulls and repeats")
    return str(samples / "odd")


@pytest.fixture(params=["built_dir", "dirty_sample"])
def corpus(request):
    """Return a data directory and its texts, keyed and ordered by document ID."""
    data_dir = request.getfixturevalue(request.param)
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return data_dir, {row["doc_id"]: row["text"] or "" for row in rows}


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_stored_tokens(spark, corpus):
    (data_dir, texts), (_, encode) = corpus, tokenizer_pair("byte_bpe_50k.json")
    ids = [[*encode(text), 0] for text in texts.values()]
    starts = itertools.accumulate(map(len, ids), initial=0)
    expected = zip(
        texts, starts, map(len, ids), map(zlib.crc32, map(packed, ids)), strict=False
    )
    assert bag(queries.stored_tokens(spark, data_dir)) == Counter(expected)


def test_bpe_round_trip(spark, corpus):
    (data_dir, texts), (_, encode) = corpus, tokenizer_pair("byte_bpe_50k.json")
    expected = Counter()
    for doc_id, text in texts.items():
        payloads = packed(ids := encode(text)), text.encode()
        expected[
            doc_id, len(ids), *[hashlib.sha256(data).hexdigest() for data in payloads]
        ] += 1
    assert bag(queries.bpe_round_trip(spark, data_dir)) == expected


def test_packed_sequences(spark, corpus):
    (data_dir, texts), (_, encode) = corpus, tokenizer_pair("word_bpe_49k.json")
    ids = {doc_id: [*encode(text), 2] for doc_id, text in texts.items()}
    doc_lengths, seq_lengths = Counter(), Counter()
    for row in (
        queries.packed_sequences(spark, data_dir)
        .sort("sequence_id", "offset")
        .collect()
    ):
        token_ids = ids[row.doc_id]
        assert (row.start, row.offset) == (
            doc_lengths[row.doc_id],
            seq_lengths[row.sequence_id],
        )
        assert row.ids_crc32 == zlib.crc32(packed(token_ids[row.start :][: row.length]))
        assert row.doc_tokens == len(token_ids)
        doc_lengths[row.doc_id] += row.length
        seq_lengths[row.sequence_id] += row.length
    assert doc_lengths == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert max(seq_lengths.values()) <= 4096


def test_document_shards(spark, corpus):
    data_dir, texts = corpus
    rows = queries.document_shards(spark, data_dir).collect()
    text_bytes = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "rows") for n, text in text_bytes.items()
    ]
    assert sorted(row[:4] for row in rows) == expected
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_near_duplicates(spark, corpus):
    data_dir, texts = corpus
    rows = queries.near_duplicates(spark, data_dir).collect()
    classes = {row.doc_id: row.class_id for row in rows}
    assert sorted(row.doc_id for row in rows) == list(texts)
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert all(
        classes[class_id] == class_id <= doc_id for doc_id, class_id in classes.items()
    )
    by_words = {
        tuple(text.lower().encode().split()): classes[n] for n, text in texts.items()
    }
    assert all(
        by_words[tuple(t.lower().encode().split())] == classes[n]
        for n, t in texts.items()
    )
    assert 0.8 * len(by_words) < len({*classes.values()}) < len(by_words)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.exact_duplicates, "documents"),
        (queries.nearest_embeddings, "embeddings"),
        (queries.embedding_clusters, "embeddings"),
        (queries.url_verdicts, "pages"),
    ],
)
def test_queries_match_sql_on_dirty_tables(spark, dirty_sample, query, table):
    assert_query_matches_sql(spark, query, dirty_sample, table)


@pytest.mark.parametrize(
    ("query", "n_folds", "is_sound"),
    [
        (
            queries.toxicity_scores,
            3,
            "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.7D)",
        ),
        (
            queries.quality_scores,
            3,
            "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.5D)",
        ),
        (
            queries.language_model_scores,
            5,
            "score BETWEEN -1e9 AND 0 AND n_known <= n_tokens",
        ),
    ],
)
def test_every_dirty_document_is_scored(spark, dirty_sample, query, n_folds, is_sound):
    ids = pq.read_table(f"{dirty_sample}/documents.parquet")["doc_id"].to_pylist()
    expected = Counter((n, zlib.crc32(str(n).encode()) % n_folds == 1) for n in ids)
    assert (
        bag(query(spark, dirty_sample).filter(is_sound), "doc_id", "held_out")
        == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_tokens,
        queries.document_shards,
        queries.near_duplicates,
        queries.language_model_scores,
    ],
)
def test_results_are_unchanged_by_executor_loss(spread_out, built_dir, query):
    expected = tuples(query(spread_out, built_dir))
    with losing_executor(spread_out):
        actual = tuples(query(spread_out, built_dir))
    assert_rows_equal(actual, expected, 1e-6)


def mined_negatives(spark, data_dir):
    return queries.mine_sampled_hard_negatives(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, mined_negatives, queries.embedding_clusters]
)
def test_url_and_embedding_results_are_unchanged_by_executor_loss(
    spread_out, samples, query
):
    expected = bag(query(spread_out, samples / "sf0.01"))
    with losing_executor(spread_out):
        assert bag(query(spread_out, samples / "sf0.01")) == expected != {}
