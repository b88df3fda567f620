"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the ``documents`` and ``labels`` tables used to train the two classifiers.
Every stage except the last returns a subset of its input rows unchanged, including extra columns.

All stages treat null text as empty, never truncate text, and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from chaincrew.llm.corpus import read_table
from chaincrew.llm.exact_dedup import drop_exact_duplicates
from chaincrew.llm.near_dedup import drop_near_duplicates
from chaincrew.llm.quality import drop_low_quality
from chaincrew.llm.queries import (
    document_site,
    pack_for_training,
    train_quality_model,
    train_toxicity_model,
)
from chaincrew.llm.toxicity import drop_toxic
from chaincrew.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxicity of at least 0.7. Only text is scored, so duplicates score equally."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose probability of being low quality exceeds 0.5, based on text and site.

    The site is derived from ``source`` and ``lang``; nulls are treated as a separate site.
    """
    return drop_low_quality(docs, train_quality_model(spark, sf_dir), *document_site())


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the lowest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster, plus all rows with a null id."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents, in id order, into chunks packed into 4,096-token sequences."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
