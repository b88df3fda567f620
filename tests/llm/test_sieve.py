"""Tests that splitting by the ID Bloom filter loses no rows, even when it is saturated."""

import pytest

from chaincrew.llm import sieve
from tests.llm.samples import bag, documents


@pytest.mark.parametrize(
    ("n_words", "most_suspects"), [(sieve.N_WORDS, 103), (4, 1000)]
)
def test_split_preserves_all_rows_and_has_no_false_negatives(
    spark, monkeypatch, n_words, most_suspects
):
    monkeypatch.setattr(sieve, "N_WORDS", n_words)
    docs = documents(
        spark, [(n, "") for n in [None, None, 0, *range(-1000, 1000)]], clashing=True
    )
    target_docs = docs.filter("doc_id IS NULL OR doc_id % 20 = 0")
    candidates, unmatched = map(
        bag, sieve.split_by_id_filter(docs, target_docs.select("doc_id"))
    )
    assert candidates + unmatched == bag(docs) and not bag(target_docs) - candidates
    assert candidates.total() <= most_suspects
