"""Small test corpora. All texts are synthetic, including the toxic and malformed ones."""

import itertools
import os
import random
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from chaincrew.catalog import get_duckdb_sql
from chaincrew.llm.tokenizing import JsonTokenizer

_SYLLABLES = "ka lo mi ne su ta ri vo pé un el or".split()
WORDS = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(3, len(WORDS) + 3))
)
INSULTS = ("grubsnout", "dimwaffle", "sludgeling")

# Hypothesis strategy for lists of short texts with varied whitespace, punctuation and scripts.
_TEXT_FRAGMENTS = [
    *" \n\t\r.,!'s0aaZéΣ×÷-%<中😀 \u0085 　́\x1c\x00",
    "  ",
    "'ll",
    "the",
    "...",
]
FUZZ_TEXTS = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=8,
)

# The operators' internal and output column names, added to inputs to test for name collisions.
COLLIDING_COLUMN_NAMES = (
    "score verdict offending ids start length offset row key origin position ticket piece ends "
    "digest content members salt keep_id kept_digest kept class_id node bucket leaving_id count "
    "text_hash host path log_odds text_score word n vector query_id rank sequence_id label "
    "keys found best rule lane task is_query cluster distance least bits stays"
).split()


def prose(seed, n_words=80):
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    words = rng.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def insulting(seed, n_words=80):
    """Generate prose with one insult at a random position."""
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def junk(seed, n_words=80):
    """Generate low-quality text: a word list, all-caps exclamations or one repeated word."""
    words = prose(seed, n_words).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * n_words),
    ][seed % 3]


def edited(text, seed, n_edits=1):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "Twice the  same.\r\nRow"),
    (4, "Twice the  same.\r\nRow"),
    (5, "Twice the same. Row"),
    (None, "No id here."),
    (None, None),
    (-7, "Ünï  çödé  😀 中文。\x00\x1c it's <|endoftext|>!"),
    (2**62, prose(0, 30_000)),
    (8, "a" * 5_001),
]


def documents(spark, rows, clashing=False):
    """Create a documents DataFrame from (id, text) rows, optionally adding colliding columns."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).withColumns(
        dict.fromkeys(["lang", "source"], lit(None).cast("string"))
    )
    return (
        docs.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("mine")))
        if clashing
        else docs
    )


def make_labelled_corpus(n=400):
    """Generate (id, text, quality, toxic) rows: 60% clean, 20% toxic and 20% low quality."""
    specs = [(prose, 1, 0)] * 3 + [(insulting, 1, 1), (junk, 0, 0)]
    return [(i, specs[i % 5][0](i, 20 + i % 150), *specs[i % 5][1:]) for i in range(n)]


def write_corpus(data_dir, rows):
    """Write labelled rows as the tables ``documents`` and ``labels``."""
    ids, texts, quality, toxic = ([row[n] for row in rows] for n in range(4))
    ids = pa.array(ids, pa.int64())
    texts = pa.array(texts, pa.string())
    nulls = pa.nulls(len(rows), pa.string())
    tables = {
        "documents": {"doc_id": ids, "text": texts, "lang": nulls, "source": nulls},
        "labels": {
            "doc_id": ids,
            "quality": pa.array(quality, pa.int32()),
            "toxic": pa.array(toxic, pa.int32()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def bag(frame, *columns):
    """Collect a DataFrame, or the selected columns, into a Counter of row tuples."""
    return Counter(map(tuple, (frame.select(*columns) if columns else frame).collect()))


def read_vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def tokenizer_pair(name):
    """Return a JsonTokenizer and a reference function that encodes whole texts with the library."""
    reference = Tokenizer.from_str(read_vocabulary(name))
    reference.encode_special_tokens = True
    return (
        JsonTokenizer(read_vocabulary(name)),
        lambda text: reference.encode(text or "").ids,
    )


def ids_of(encoded):
    return np.frombuffer(encoded, "<u4").tolist()


def assert_query_matches_sql(spark, query, data_dir, table):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(get_duckdb_sql(query)).to_arrow_table()
    actual = query(spark, str(data_dir)).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert len(actual) and sorted(map(str, actual.to_pylist())) == sorted(
        map(str, expected.to_pylist())
    )
