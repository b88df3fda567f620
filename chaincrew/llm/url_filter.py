"""Filter URLs against allowlists and blocklists that may contain many millions of rules.

A rule consists of a host and a path prefix. It matches that host and all its subdomains, and the
longest matching rule wins. Rules are stored in a sorted digest array, and each URL needs two
lookups. The first queries the URL's domain suffixes that have as many labels as some rule's host,
and returns the path lengths of their rules. The second queries only the path prefixes of those
lengths. A very long rule therefore costs no more per URL than a short one.
"""

import json
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
)

from chaincrew.llm.digest_array import SHARD_BYTES, DigestArray
from chaincrew.operators.joins import skew_safe_join
from chaincrew.sources import files
from chaincrew.sources.workspace import materialize, make_scratch_path

ALLOW, BLOCK = "allow", "block"
# An index up to this size is copied to every executor's disk, which avoids shuffling the pages.
MAX_BROADCAST_BYTES = 1 << 30

_ENTRY_SCHEMA = "key string, verdict string, host_length int, path_lengths array<int>"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class RuleIndex:
    """Persisted URL rules and the distinct label counts of their hosts."""

    entries: DigestArray
    label_counts: list[int]

    @classmethod
    def build(
        cls, rules: DataFrame, folder: str | None = None, shard_bytes: int = SHARD_BYTES
    ) -> "RuleIndex":
        """Index ``host``, ``path`` and ``verdict`` rows in ``folder`` (default: a scratch folder).

        Hosts are lowercased, and a null path is treated as empty, which matches every path. Rules
        are deduplicated, and ``block`` wins on conflict. A row is dropped if its verdict is neither
        ``allow`` nor ``block``, its host is null or empty, or no URL could have that host and path.
        Tasks write through Arrow, so the folder must be on a shared mount, HDFS, S3 or GCS.
        """
        folder = folder or make_scratch_path(rules.sparkSession, "url-rules")
        lowercased = rules.select(
            _ascii_lower(col("host")).alias("host"), "path", "verdict"
        )
        normalized = lowercased.fillna({"path": ""})
        is_well_formed = col("host").rlike(r"\A[^/?#]+\z") & col("path").rlike(
            r"\A(/[^?#]*)?\z"
        )
        valid_rules = materialize(
            normalized.filter(is_well_formed & col("verdict").isin(ALLOW, BLOCK)),
            "rules",
        )
        rule_entries = valid_rules.selectExpr(
            "host || path AS key", "verdict", "length(host) AS host_length"
        )
        host_entries = valid_rules.selectExpr(
            "host AS key", "length(path) AS path_length"
        )
        entries = (
            rule_entries.unionByName(host_entries, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                F.max("verdict").alias("verdict"),
                F.max("host_length").alias("host_length"),
                # The set size is bounded by the length of the host's longest rule, not its rule count.
                collect_set("path_length").alias("path_lengths"),
            )
        )
        # Safe to collect: real hosts have at most 127 labels, and n counts need n * n characters.
        (counts,) = valid_rules.select(
            collect_set(regexp_count("host", lit(r"\.")) + 1)
        ).first()
        label_counts = sorted(counts) or [1]
        files.write_text_file(
            rules.sparkSession, f"{folder}/label_counts", json.dumps(label_counts)
        )
        return cls(
            DigestArray.write(entries, folder, _ENTRY_SCHEMA, shard_bytes), label_counts
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "RuleIndex":
        """Open a previously built index."""
        entries = DigestArray.open(spark, folder, _ENTRY_SCHEMA)
        return cls(
            entries, json.loads(files.read_text_file(spark, f"{folder}/label_counts"))
        )


def classify_urls(
    pages: DataFrame,
    index: RuleIndex,
    url: str | Column = "url",
    default: str = ALLOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each row's ``host`` and ``path``, the best matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to a ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``.
    Userinfo and port remain part of the host; pass ``strip_userinfo_and_port(...)`` to ignore them.

    ``rule`` is the concatenated host and path. Ties in rule length are broken by the longer host.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Every row is classified,
    including duplicates. Input columns are preserved, except that those four names are overwritten.
    """
    classified = _apply_url_rules(pages, index, url, default, max_broadcast_bytes)
    added_columns = ["host", "path", "rule", "verdict"]
    input_columns = [
        col("row")[name].alias(name) for name in pages.drop(*added_columns).columns
    ]
    return classified.select(*input_columns, *added_columns)


def drop_blocked(
    pages: DataFrame, index: RuleIndex, url: str | Column = "url", default: str = ALLOW
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, unchanged."""
    classified = _apply_url_rules(pages, index, url, default, MAX_BROADCAST_BYTES)
    return classified.filter(col("verdict") == ALLOW).select("row.*")


def strip_userinfo_and_port(url: str | Column) -> Column:
    """Strip the userinfo, port and trailing host dot, which could let a URL bypass a rule."""
    authority_pattern = (
        r"(?s)\A(.*?://)(?:[^/?#]*@)?([^/?#]*?)\.?(?::[0-9]*)?(?=[/?#]|\z)"
    )
    return regexp_replace(url, authority_pattern, "$1$2")


def _apply_url_rules(
    pages: DataFrame,
    index: RuleIndex,
    url: str | Column,
    default: str,
    max_broadcast_bytes: int,
) -> DataFrame:
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}")
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    parsed = pages.select(
        struct("*").alias("row"), _ascii_lower(host).alias("host"), path.alias("path")
    )
    if index.entries.n_bytes <= max_broadcast_bytes:
        matched = _with_best_rule(
            parsed, index.label_counts, index.entries.find_in_place
        )
    else:
        distinct_urls = parsed.select("host", "path").distinct()
        best_rules = _with_best_rule(
            distinct_urls, index.label_counts, index.entries.find_by_shuffle
        )
        matched = skew_safe_join(
            parsed, best_rules.filter("best IS NOT NULL"), ["host", "path"], "left"
        )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return matched.select("row", "host", "path", col("best.key").alias("rule"), verdict)


def _with_best_rule(df: DataFrame, label_counts: list[int], lookup) -> DataFrame:
    counts_sql = ", ".join(map(str, label_counts))
    domains_sql = f"transform(array({counts_sql}), n -> substring_index(host, '.', -n))"
    host_matches = lookup(df.withColumn("keys", array_distinct(expr(domains_sql))))
    lengths_sql = "filter(site.path_lengths, n -> n <= length(path))"
    prefixes_sql = f"transform(found, site -> transform({lengths_sql}, n -> site.key || left(path, n)))"
    rule_matches = lookup(
        host_matches.withColumn("keys", flatten(expr(prefixes_sql))).drop("found")
    )
    ranking_sql = (
        "transform(found, rule -> struct(length(rule.key), rule.host_length, rule))"
    )
    return rule_matches.withColumn("best", array_max(expr(ranking_sql))["rule"]).drop(
        "found"
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)
