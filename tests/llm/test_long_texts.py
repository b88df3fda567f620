"""Test that chunking very long texts bounds memory usage without changing results."""

import tracemalloc
from functools import cache
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings

from chaincrew.llm import near_dedup, tokenizing, toxicity, words
from chaincrew.llm.quality import compute_text_statistics
from tests.llm.samples import FUZZ_TEXTS, ids_of, prose, tokenizer_pair

cached_tokenizer_pair = cache(tokenizer_pair)


def make_example_batch(texts):
    doc_ids = np.arange(len(texts))
    return pa.record_batch({"doc_id": doc_ids, "label": doc_ids % 2, "text": texts})


def toxicity_scores(texts):
    hashes = np.sort(words.Words.plain(pa.array(["the", "aa", "kalomi"])).hashes())
    model = toxicity.ToxicityModel(
        toxicity.FeatureVocabulary(hashes), np.array([1.0, 2.0, 3.0]), -4.0
    )
    return model.judge(texts)["score"].tolist()


def cue_counts(texts):
    return sorted(
        zip(*toxicity._count_features(make_example_batch(texts)).values(), strict=True)
    )


def sketches(texts):
    result = near_dedup._compute_signatures(
        near_dedup.NearDedupConfig(), make_example_batch(texts)
    )
    return result["fingerprint"], list(map(list, result["signatures"]))


STEPS = {
    "toxicity": toxicity_scores,
    "cues": cue_counts,
    "quality": lambda texts: compute_text_statistics(texts).tolist(),
    "exact_dedup": lambda texts: words.collapse_whitespace(texts).to_pylist(),
    "near_dedup": sketches,
    "tokens": lambda texts: cached_tokenizer_pair("word_bpe_49k.json")[0].encode(texts),
}


@settings(deadline=None, max_examples=100)
@given(texts=FUZZ_TEXTS)
def test_chunking_does_not_change_results(texts):
    texts = pa.array([*texts, " ".join(texts)])
    expected = {name: step(texts) for name, step in STEPS.items()}
    encoder, reference_encode = cached_tokenizer_pair("byte_bpe_50k.json")
    with patch.object(words, "PIECE_BYTES", 4), patch.object(
        tokenizing, "_PIECE_BYTES", 4
    ):
        assert {name: step(texts) for name, step in STEPS.items()} == expected
        encoded = encoder.encode(texts).to_pylist()
    assert list(map(ids_of, encoded)) == list(map(reference_encode, texts.to_pylist()))


@pytest.fixture(scope="module")
def fifty_megabytes():
    rng = np.random.default_rng(0)
    sentences = [prose(n, 9) for n in range(20_000)]
    text = " ".join(
        map(sentences.__getitem__, rng.integers(len(sentences), size=1_100_000))
    )
    return pa.array([text[:50_000_000]])


@pytest.mark.parametrize("step", STEPS)
def test_peak_memory_is_bounded_for_large_text(fifty_megabytes, step):
    tracemalloc.start()
    try:
        STEPS[step](fifty_megabytes)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert fifty_megabytes.nbytes >= 50_000_000 and peak < 10 * fifty_megabytes.nbytes
