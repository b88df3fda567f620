"""Operators that prepare a text corpus for training language models.

Operators take DataFrames with ``doc_id`` and ``text`` columns, ignore other columns unless
documented otherwise, and treat null text as an empty string. Empty input produces an empty result
with the same output schema. Token ids are serialized as binary values of little-endian uint32.

Nothing outside this package depends on it.
"""
