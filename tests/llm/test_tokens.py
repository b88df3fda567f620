"""Tests for encoding, storing and packing token IDs against reference tokenizers on full texts."""

import base64
import itertools
import math
import pickle
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from chaincrew.llm import tokenizing
from chaincrew.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from chaincrew.llm.packing import PackingConfig, find_optimal_cuts, pack_documents
from chaincrew.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    FUZZ_TEXTS,
    documents,
    ids_of,
    prose,
    tokenizer_pair,
    read_vocabulary,
)

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
cached_tokenizer_pair = cache(tokenizer_pair)


@cache
def bpe_pair(name):
    lines = map(str.split, read_vocabulary(name).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe(read_vocabulary(name)), reference


def encode_to_lists(encoder, texts):
    return [ids_of(row) for row in encoder.encode(pa.array(texts)).to_pylist()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(texts=FUZZ_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, reference = cached_tokenizer_pair(name)
    assert encode_to_lists(encoder, texts) == [reference(text) for text in texts]


def test_word_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    encoder, reference = tokenizer_pair("byte_bpe_50k.json")
    for text in map(prose, range(5)):
        assert encode_to_lists(encoder, [text]) == [reference(text)]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    reference = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json"))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = tokenizing.JsonTokenizer(reference.to_str())
    assert encode_to_lists(encoder, [prose(1)]) == [reference.encode(prose(1)).ids]


@pytest.mark.parametrize("name", RANK_FILES)
@settings(deadline=None, max_examples=100)
@given(texts=FUZZ_TEXTS)
def test_bpe_merges_match_tiktoken(name, texts):
    bpe, reference = bpe_pair(name)
    assert encode_to_lists(bpe, texts) == [
        reference.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("name", RANK_FILES)
def test_bpe_merges_match_tiktoken_across_vocabulary(name):
    bpe, reference = bpe_pair(name)
    tokens = [
        token.decode(errors="ignore") for token in reference.token_byte_values()[::7]
    ]
    texts = [a + b.strip() * 2 for a, b in itertools.pairwise(tokens)]
    assert encode_to_lists(bpe, texts) == [
        reference.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_bpe_round_trip(spark, rows):
    bpe, reference = bpe_pair(RANK_FILES[0])
    docs = documents(spark, rows, clashing=True).coalesce(2)
    actual = decode_ids(encode_texts(docs, bpe), bpe).collect()
    assert Counter((row.doc_id, row.decoded.decode()) for row in actual) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert all(
        ids_of(row.ids) == reference.encode_ordinary(row.decoded.decode())
        for row in actual
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (6, "a! " * 600_000)], []], ids=["odd", "empty"]
)
def test_token_files_round_trip(spread_out, tmp_path, rows):
    encoder, reference = cached_tokenizer_pair("byte_bpe_50k.json")
    write_token_files(
        documents(spread_out, rows, clashing=True), str(tmp_path), encoder, 0, 1000
    )
    # Simulate a partially written file left by a failed task.
    (tmp_path / "tokens-000000-lost.arrow").write_bytes(b"ARROW1")
    stored = (
        read_token_files(spread_out, f"file:{tmp_path}")
        .toArrow()
        .sort_by("start")
        .to_pylist()
    )
    actual = [(row["doc_id"], *ids_of(row["ids"])) for row in stored]
    assert Counter(actual) == Counter(
        (doc_id, *reference(text), 0) for doc_id, text in rows
    )
    assert actual == sorted(
        actual, key=lambda row: math.inf if row[0] is None else row[0]
    )
    starts = itertools.accumulate((len(row) - 1 for row in actual), initial=0)
    assert [row["start"] for row in stored] == list(starts)[:-1]

    unmasked = []
    for ids, mask in TokenSequences(str(tmp_path)):
        assert len(ids) == len(mask) == 1000 and ids.dtype == np.uint16
        unmasked += ids[mask.to_numpy(zero_copy_only=False)].tolist()
    assert unmasked == [token for row in actual for token in row[1:]]


def test_sequences_are_read_without_copying_or_reopening(spark, tmp_path, monkeypatch):
    encoder, _ = cached_tokenizer_pair("byte_bpe_50k.json")
    write_token_files(
        documents(spark, [(1, prose(1, 9000))]), str(tmp_path), encoder, 70_000
    )
    sequences = TokenSequences(str(tmp_path))
    allocated = pa.total_allocated_bytes()
    ids, mask = sequences[len(sequences) - 1]
    assert pa.total_allocated_bytes() <= allocated and not ids.flags.owndata
    assert ids[mask.true_count - 1] == 70_000
    first_ids = pickle.loads(pickle.dumps(sequences))[0][0]
    monkeypatch.delattr(pa, "memory_map")
    assert np.array_equal(sequences[0][0], first_ids)


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 25])),
        min_size=1,
        max_size=9,
    )
)
def test_optimal_cuts_match_brute_force_cost(steps):
    positions = list(itertools.accumulate((length for length, _ in steps), initial=0))
    penalty = dict(zip(positions, [0, *[cost for _, cost in steps]], strict=True))

    def total_cost(cuts):
        spans = itertools.pairwise(cuts)
        return sum(
            10 - (b - a) + penalty[b] if b - a <= 10 else math.inf for a, b in spans
        )

    candidates = (
        c for n in range(len(steps)) for c in itertools.combinations(positions[1:-1], n)
    )
    min_cost = min(
        total_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
    )
    assert (
        total_cost(find_optimal_cuts(positions, list(penalty.values()), 10)) == min_cost
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_segments_reconstruct_documents_in_order(spread_out, rows):
    encoder, reference = cached_tokenizer_pair("word_bpe_49k.json")
    docs = documents(spread_out, rows, clashing=True)
    segments = pack_documents(docs, encoder, 2, PackingConfig(capacity=50)).collect()
    rebuilt, seq_lengths = [], Counter()
    for seg in sorted(segments, key=lambda seg: (seg.sequence_id, seg.offset)):
        if seg.start == 0:
            rebuilt.append([seg.doc_id, seg.doc_tokens])
        assert (seg.start, seg.offset) == (
            len(rebuilt[-1]) - 2,
            seq_lengths[seg.sequence_id],
        )
        rebuilt[-1] += ids_of(seg.ids)
        seq_lengths[seg.sequence_id] += seg.length
    expected = [
        (doc_id, len(reference(text)) + 1, *reference(text), 2) for doc_id, text in rows
    ]
    assert Counter(map(tuple, rebuilt)) == Counter(expected)
    assert max(seq_lengths.values(), default=0) <= 50
    assert rebuilt == sorted(
        rebuilt, key=lambda row: math.inf if row[0] is None else row[0]
    )


def test_prose_is_split_at_sentence_boundaries_with_little_padding(spark):
    encoder, reference = cached_tokenizer_pair("word_bpe_49k.json")
    docs = documents(spark, [(i, prose(i, 50 + 37 * (i % 40))) for i in range(200)])
    segments = pack_documents(docs, encoder, 2, PackingConfig(capacity=1024)).collect()
    assert {ids_of(seg.ids)[-1] for seg in segments} == {2, *reference(".")}
    n_sequences = len({seg.sequence_id for seg in segments})
    assert sum(seg.length for seg in segments) > 0.96 * 1024 * n_sequences
