"""Helpers for reading corpus tables, holding out a fold and sampling labelled training examples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from chaincrew.sources.feeds import get_feed_path

# Maximum number of labelled documents used to fit a classifier.
MAX_EXAMPLES = 50_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` using the schema stored in the file."""
    return spark.read.parquet(get_feed_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty()).alias("text_hash")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_cols``."""
    return docs.select(col("doc_id").cast("long"), text_or_empty(), *extra_cols)


def held_out(n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` puts a row in fold 1. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deterministic sample of documents joined with their 0 or 1 ``label``.

    Conflicting labels resolve to the maximum. At most ``max_examples`` ids are broadcast, which
    avoids shuffling the text.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(label) IN (0, 1)")
    deduped = valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    sample = deduped.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    return select_texts(docs).join(broadcast(sample), "doc_id")
