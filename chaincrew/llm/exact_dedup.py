"""Skew-resistant exact deduplication, even when one text makes up much of the corpus.

Duplicates are aggregated in three stages: within each task, per digest and salt, and then across
salts. The digest is only a partitioning key; every stage compares the full text.

Digests are counted first, without carrying the text. A text with a unique digest has no duplicates
and passes through the stages without its content, so only the text of candidates is shuffled.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    rank,
    regexp_replace,
    row_number,
    sha2,
    size,
    struct,
    when,
)

from chaincrew.llm.corpus import select_texts, text_or_empty
from chaincrew.llm.sieve import split_by_id_filter
from chaincrew.llm.tasks import map_chunks
from chaincrew.llm.words import collapse_whitespace
from chaincrew.operators.joins import skew_safe_join
from chaincrew.sources.workspace import materialize

# Maximum number of hot digests to salt, which bounds the broadcast size. Any digest beyond the
# limit accounts for less than 1 / _MAX_SALTED_DIGESTS of the rows.
_MAX_SALTED_DIGESTS = 100_000
_LOCAL_CHUNK_BYTES = 1 << 23


def sha256_hex(content: bytes) -> str:
    """Return the SHA-256 hex digest used to partition texts."""
    return hashlib.sha256(content).hexdigest()


def group_exact_duplicates(
    docs: DataFrame, n_salts: int = 32, digest: Callable[[bytes], str] = sha256_hex
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and text ``digest`` for each row.

    Texts of any length are duplicates if they match after collapsing each run of ASCII whitespace
    to one space. Null text is treated as empty. The smallest id in each group is kept. Repeated
    rows are each counted and get the same result. A null id is kept only if its group has no
    non-null id.

    Digests with more than ``n_salts`` rows are salted; the rest skip the final stage.
    """
    stats = _Census.take(docs, digest)
    candidates, _ = split_by_id_filter(select_texts(docs), stats.sharing_ids)
    _, unique = split_by_id_filter(stats.digests, stats.sharing_ids)
    singletons = unique.selectExpr(
        "digest", "X'' AS content", "array(doc_id) AS members"
    )
    return _merge_groups(
        _build_local_groups(candidates, digest).union(singletons), stats.counts, n_salts
    )


def drop_exact_duplicates(docs: DataFrame, n_salts: int = 32) -> DataFrame:
    """Return the kept row of each ``group_exact_duplicates`` group, with all its columns.

    A kept row that is repeated is returned once. Rows without duplicates are not shuffled.
    """
    stats = _Census.take(docs, sha256_hex)
    candidates, unique = split_by_id_filter(docs, stats.sharing_ids)
    local_groups = _build_local_groups(select_texts(candidates), sha256_hex)
    canonical = _merge_groups(local_groups, stats.counts, n_salts).filter("kept")
    keep_keys = canonical.selectExpr("keep_id", "digest AS kept_digest")
    # The pattern skips single spaces, which avoids nearly all replacements.
    normalized = regexp_replace(
        text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    keyed = candidates.select(
        struct(col("doc_id").cast("long"), sha2(normalized, 256)).alias("key"),
        struct("*").alias("row"),
    )
    join_condition = col("key") == struct("keep_id", "kept_digest")
    deduped = keyed.dropDuplicates(["key"]).join(keep_keys, join_condition, "left_semi")
    return unique.union(deduped.select("row.*"))


class _Census(NamedTuple):
    """Per-row digests, the ``count`` of each duplicated digest, and the ids with such a digest."""

    digests: DataFrame
    counts: DataFrame
    sharing_ids: DataFrame

    @classmethod
    def take(cls, docs: DataFrame, digest: Callable[[bytes], str]) -> "_Census":
        def compute_digests(portion: pa.RecordBatch) -> dict:
            contents = collapse_whitespace(portion["text"]).to_pylist()
            return {"doc_id": portion["doc_id"], "digest": list(map(digest, contents))}

        digests = map_chunks(
            select_texts(docs), compute_digests, "doc_id long, digest string"
        )
        digests = materialize(digests, "digests")
        counts = materialize(
            digests.groupBy("digest").count().filter("count > 1"), "shared-digests"
        )
        return cls(
            digests,
            counts,
            skew_safe_join(digests, counts, "digest", "left_semi").select("doc_id"),
        )


def _build_local_groups(texts: DataFrame, digest: Callable[[bytes], str]) -> DataFrame:
    combine = partial(_combine_locally, digest)
    schema = "digest string, content binary, members array<long>"
    return map_chunks(texts, combine, schema, portion_bytes=_LOCAL_CHUNK_BYTES)


def _merge_groups(
    local_groups: DataFrame, counts: DataFrame, n_salts: int
) -> DataFrame:
    """Merge task-local groups, first per salt and then globally."""
    merged = materialize(_merge_salted(local_groups, counts, n_salts), "salted-groups")
    text_window = Window.partitionBy("digest", "content")
    global_stats = merged.filter("content IS NOT NULL").select(
        "digest",
        "salt",
        "variant",
        F.min("winner").over(text_window).alias("overall_winner"),
        F.sum("n_rows").over(text_window).alias("overall_rows"),
    )
    salted = merged.filter("salt >= 0").join(
        global_stats, ["digest", "salt", "variant"]
    )
    groups = merged.filter("salt < 0").select("members", "winner", "n_rows", "digest")
    groups = groups.union(
        salted.select("members", "overall_winner", "overall_rows", "digest")
    )
    return groups.withColumn("doc_id", explode("members")).selectExpr(
        "doc_id",
        "winner AS keep_id",
        "n_rows AS group_size",
        "doc_id <=> winner AS kept",
        "digest",
    )


def _combine_locally(digest: Callable[[bytes], str], portion: pa.RecordBatch) -> dict:
    groups = defaultdict(list)
    contents = collapse_whitespace(portion["text"]).to_pylist()
    for doc_id, content in zip(portion["doc_id"].to_pylist(), contents, strict=True):
        groups[content].append(doc_id)
    return {
        "digest": [digest(content) for content in groups],
        "content": list(groups),
        "members": list(groups.values()),
    }


def _merge_salted(
    local_groups: DataFrame, counts: DataFrame, n_salts: int
) -> DataFrame:
    """Annotate each local group with the minimum id and row count of its text within its salt.

    Unsalted digests get salt -1. ``variant`` distinguishes texts whose digests collide. Content is
    retained once per salt for the final stage; member lists are never concatenated.
    """
    hot_digests = counts.filter(col("count") > n_salts)
    top_digests = hot_digests.orderBy(desc("count"), "digest").limit(
        _MAX_SALTED_DIGESTS
    )
    salt = when(col("count").isNull(), -1).otherwise(
        pmod(F.hash("members"), lit(n_salts))
    )
    salted = local_groups.join(broadcast(top_digests), "digest", "left").withColumn(
        "salt", salt
    )
    salt_window = Window.partitionBy("digest", "salt").orderBy("content")
    text_window = salt_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_first = row_number().over(salt_window) == rank().over(salt_window)
    return salted.select(
        "digest",
        "salt",
        "members",
        rank().over(salt_window).alias("variant"),
        F.min(array_min("members")).over(text_window).alias("winner"),
        F.sum(size("members")).over(text_window).alias("n_rows"),
        when(is_first & (col("salt") >= 0), col("content")).alias("content"),
    )
