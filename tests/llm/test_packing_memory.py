"""Tests that a packing task keeps only one copy of its token buffer in memory."""

import tracemalloc
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from chaincrew.llm import packing

CHUNK_TOKENS = 1 << 19


def test_peak_memory_stays_below_two_token_buffers():
    def encode(_texts, _end_id):
        return np.ones(CHUNK_TOKENS, np.uint32), np.array([0, CHUNK_TOKENS])

    config = packing.PackingConfig()
    tokenizer = SimpleNamespace(n_ids=3, sentence_ends=[0], encode_documents=encode)
    inputs = iter([pa.record_batch({"doc_id": [n], "text": [""]}) for n in range(24)])
    with patch.object(
        packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=int)
    ):
        tracemalloc.start()
        try:
            batches = packing._pack_partition(
                SimpleNamespace(value=tokenizer), 2, config, inputs
            )
            n_tokens = sum(batch["length"].sum() for batch in batches)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
    assert n_tokens == 24 * CHUNK_TOKENS and peak_bytes < 2 * 4 * config.stretch_tokens
