"""Word-level unigram model, used as a baseline for stronger language models.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The
vocabulary grows with the corpus, so only the most frequent words are broadcast. The rest are looked
up with a join, where no word is frequent enough to cause skew.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, log2, monotonically_increasing_id

from chaincrew.functions.expressions import named
from chaincrew.llm.arrays import row_sums
from chaincrew.llm.corpus import text_hash, select_texts
from chaincrew.llm.tasks import map_chunks
from chaincrew.sources.workspace import materialize

# Words never contain a space, so this cannot collide with a real word.
_END_TOKEN = " "
_CHUNK_BYTES = 1 << 23


def count_words(docs: DataFrame) -> DataFrame:
    """Return each ``word`` in the corpus, including the end token, with its count ``n``."""

    def count_batch(part: pa.RecordBatch) -> dict:
        words, counts = pc.value_counts(_split_words(part["text"])[0]).flatten()
        return {
            "word": pa.concat_arrays([words, pa.array([_END_TOKEN], words.type)]),
            "n": np.append(counts, len(part)),
        }

    counts = map_chunks(
        select_texts(docs),
        count_batch,
        "word string, n long",
        portion_bytes=_CHUNK_BYTES,
    )
    return materialize(
        counts.filter("word <> ''").groupBy("word").agg(*named(n="sum(n)")), "words"
    )


def unigram_scores(
    docs: DataFrame, counts: DataFrame, n_broadcast: int = 400_000
) -> DataFrame:
    """Compute each row's log10 probability as ``base_score``, with add-0.5 smoothing.

    Also returns ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and
    ``train_tokens`` (the sum of all counts). A null or empty text has only the end token.
    """
    n_train, vocab_size = counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
    frequent = counts.filter(
        col("n") > _find_count_cutoff(counts, n_broadcast)
    ).toArrow()
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(
        frequent.combine_chunks()
    )
    partial_scores = map_chunks(
        select_texts(docs, text_hash()),
        partial(_score_frequent_words, frequent_broadcast),
        "doc_id long, text_hash long, n_tokens long, n_known long, mass double, rare array<string>",
        portion_bytes=_CHUNK_BYTES,
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id()), "unigrams"
    )
    rare_df = partial_scores.selectExpr("row", "explode(rare) AS word").join(
        counts, "word"
    )
    rare_df = rare_df.groupBy("row").agg(
        *named(n_rare="count(*)", rare_mass="sum(log10(2 * n + 1))")
    )
    # ``mass`` is the log-probability gain of known tokens over out-of-vocabulary (OOV) tokens.
    oov_log_prob = f"-log10({2 * n_train + vocab_size + 1}D)"
    return partial_scores.join(rare_df, "row", "left").selectExpr(
        "doc_id",
        "text_hash",
        "n_tokens",
        "n_known + coalesce(n_rare, 0) AS n_known",
        f"{n_train}L AS train_tokens",
        f"n_tokens * {oov_log_prob} + mass + coalesce(rare_mass, 0) AS base_score",
    )


def _find_count_cutoff(counts: DataFrame, n_words: int) -> int:
    """Return a count that at most ``n_words`` words exceed, using a histogram of up to 256 bins."""
    histogram = counts.groupBy(floor(4 * log2("n"))).agg(
        *named(top="max(n)", size="count(*)")
    )
    for bucket in sorted(histogram.collect(), reverse=True):
        n_words -= bucket.size
        if n_words < 0:
            return bucket.top
    return 0


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return flat words and text offsets. Leading or trailing whitespace yields an empty word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    return word_lists.values, word_lists.offsets.to_numpy()


def _score_frequent_words(frequent: Broadcast, part: pa.RecordBatch) -> dict:
    vocabulary = frequent.value["word"].combine_chunks()
    log_counts = np.append(np.log10(2 * frequent.value["n"].to_numpy() + 1), 0)
    words, offsets = _split_words(part["text"])
    words = pa.concat_arrays([words, pa.array([_END_TOKEN], words.type)])
    token_idx = np.flatnonzero(pc.binary_length(words).to_numpy()[:-1])
    offsets = np.searchsorted(token_idx, offsets)
    token_idx = np.insert(token_idx, offsets[1:], len(words) - 1)
    offsets = offsets + np.arange(len(offsets))
    vocab_idx = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()[token_idx]
    rare_idx = np.flatnonzero(vocab_idx < 0)
    rare_offsets = np.searchsorted(rare_idx, offsets).astype(np.int32)
    return {
        "doc_id": part["doc_id"],
        "text_hash": part["text_hash"],
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets) - np.diff(rare_offsets),
        "mass": row_sums(log_counts[vocab_idx], offsets),
        "rare": pa.ListArray.from_arrays(rare_offsets, words.take(token_idx[rare_idx])),
    }
