"""Parse published blocklist and allowlist text files into URL filter rules.

The format is detected per line, so a directory or a single file may mix these formats::

    example.org                    a domain, also as .example.org or *.example.org
    https://example.org/ads/       a domain and path prefix, with or without a scheme
    0.0.0.0 a.example b.example    a hosts file entry
    ||example.org^                 an Adblock rule, which may have a path instead of the ^
    @@||example.org^               an Adblock exception, parsed as an allow rule

Comments start with ``#`` or ``!``. Lines with a query string, wildcard, option or other condition
that a rule cannot express are unsupported, because ignoring the condition would match more URLs
than intended.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    struct,
    when,
)

from chaincrew.llm.url_filter import ALLOW, BLOCK

_COMMENT_PATTERN = r"(?s)(?:\A\[|(?:\A|\s)[#!]).*"
_IP_ADDRESS_PATTERN = r"\A(?:[0-9]++\.[0-9.]++|[0-9a-fA-F]*+:[\w:%]++)\z"
_RULE_PATTERN = (
    r"\A(?:(?:@@)?\|\||[A-Za-z]++://|\*?\.)?"
    r"([\p{L}\p{N}_][\p{L}\p{M}\p{N}_.-]*+)"
    r"(?:[\^/]|(/[^?#*^$|]++))?\z"
)


def read_rule_lists(spark: SparkSession, path: str, verdict: str = BLOCK) -> DataFrame:
    """Read a text file, or a directory recursively, and parse its lines with ``parse_rules``.

    Files may be plain or compressed. The ``file`` column holds each rule's source path.
    """
    lines = spark.read.text(str(path), recursiveFileLookup=True)
    return parse_rules(
        lines.selectExpr("_metadata.file_path AS file", "value AS line"), verdict
    )


def parse_rules(lines: DataFrame, verdict: str = BLOCK) -> DataFrame:
    """Parse the ``line`` column into one row per rule, in the schema ``RuleIndex.build`` expects.

    Adds ``host``, ``path`` and ``verdict``, replacing any existing columns with those names. Null,
    blank and comment lines are dropped, as are dotless hosts file names such as ``localhost``.
    Unsupported lines get a null host and path, so they can be reported but are ignored by the
    index. Duplicate lines are preserved, and there is no limit on line length.
    """
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"The verdict of a list must be {ALLOW} or {BLOCK}")
    words = array_remove(
        split(regexp_replace("line", _COMMENT_PATTERN, ""), r"\s+"), ""
    )
    tokenized = lines.select(struct("*").alias("row"), words.alias("words"))
    entries = (
        when(coalesce(array_size("words"), lit(0)) < 2, col("words"))
        .when(
            get("words", 0).rlike(_IP_ADDRESS_PATTERN),
            F.filter("words", _is_remote_hostname),
        )
        .otherwise(array(lit("")))
    )
    exploded = tokenized.select("row", explode(entries).alias("entry"))
    entry = col("entry")
    host, path = (
        when(entry.rlike(_RULE_PATTERN), regexp_extract(entry, _RULE_PATTERN, i))
        for i in (1, 2)
    )
    return exploded.select(
        *[
            col("row")[name].alias(name)
            for name in lines.drop("host", "path", "verdict").columns
        ],
        rtrim(host, lit(".")).alias("host"),
        path.alias("path"),
        when(entry.startswith("@@"), ALLOW).otherwise(verdict).alias("verdict"),
    )


def _is_remote_hostname(word: Column, position: Column) -> Column:
    return (position > 0) & word.contains(".")
