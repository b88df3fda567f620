"""End-to-end pipeline tests on injected bad documents, edge-case rows and empty input."""

import pytest

import corpus_pipeline
from chaincrew.sources.workspace import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    edited,
    insulting,
    junk,
    make_labelled_corpus,
    write_corpus,
    prose,
)


def test_drops_bad_documents_and_packs_clean_ones(spark, tmp_path):
    rows = make_labelled_corpus()
    original = prose("original", 150)
    injected_texts = [
        original,
        original.replace(" ", "  ", 1),
        edited(original, 1),
        insulting(-1),
        junk(-1),
    ]
    unlabelled = [
        (doc_id, text, None, None) for doc_id, text in enumerate(injected_texts, 1000)
    ]
    segments = corpus_pipeline.run(spark, write_corpus(tmp_path, rows + unlabelled))
    clean_ids = {
        doc_id for doc_id, _, is_good, is_toxic in rows if is_good and not is_toxic
    }
    assert {segment.doc_id for segment in segments.collect()} == clean_ids | {1000}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stages_preserve_schema_and_row_values(spark, tmp_path, rows):
    data_dir = write_corpus(tmp_path, make_labelled_corpus() if rows else [])
    docs = documents(spark, rows and [*rows, (20, prose(20))], clashing=True)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_docs = materialize(stage(spark, docs, data_dir), name)
        assert filtered_docs.dtypes == docs.dtypes and not bag(filtered_docs) - bag(
            docs
        )
        docs = filtered_docs
    assert bag(pack(spark, docs, data_dir).filter("start = 0"), "doc_id") == bag(
        docs, "doc_id"
    )
    assert docs.isEmpty() == (not rows)
