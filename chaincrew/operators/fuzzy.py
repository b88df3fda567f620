"""An exact edit-distance join that uses a segment index to avoid a cross join.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one segment intact and near
its original position (Li, Deng, Wang and Feng, 2011). One side is therefore indexed by segment, and
the other probes the index with the few substrings that could match. With two edits, a string of any
length produces 3 index rows and at most 19 probe rows.

Common words produce hot buckets, whose pairs are not enumerated. Removing the shared segment from
two similar strings leaves them just as similar, so the remainders are recursively segmented and
indexed until no bucket has many more pairs than strings.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, levenshtein

from chaincrew.functions.expressions import named, explode_rows
from chaincrew.operators.joins import skew_safe_join
from chaincrew.sources.workspace import materialize

# A bucket is split again if it has more than this many candidate pairs per string.
PAIRS_PER_TEXT = 16

_BUCKET_KEYS = ["bucket", "n_indexed"]


def fuzzy_join(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """Join two single-column DataFrames on an ``edit_distance`` of at most ``max_distance``.

    The two columns must have different names. Nulls never match, and pairs are deduplicated.
    """
    (left_name,), (right_name,) = left.columns, right.columns
    distance = levenshtein(left_name, right_name, max_distance)
    with_distance = candidate_pairs(left, right, max_distance).withColumn(
        "edit_distance", distance
    )
    return with_distance.filter("edit_distance >= 0").distinct()


def candidate_pairs(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """Return the pairs that share a bucket: a superset of the matches, possibly with duplicates."""
    length_diffs = f"explode(sequence({-max_distance}, {max_distance})) AS gap"
    probe_df = (
        left.toDF("text").dropna().selectExpr("text", "true AS probes", length_diffs)
    )
    index_df = (
        right.toDF("text").dropna().selectExpr("text", "false AS probes", "0 AS gap")
    )
    pending = probe_df.union(index_df).selectExpr(
        "text",
        "probes",
        "text AS rest",
        "0L AS bucket",
        "bigint(length(text)) + gap AS n_indexed",
    )
    pending = pending.filter("n_indexed >= 0")
    finalized = []
    while not finalized or not pending.isEmpty():
        classified = materialize(
            _classify_buckets(explode_segments(pending, max_distance), max_distance),
            "segments",
        )
        finalized.append(classified.filter("NOT crowded"))
        pending = classified.filter("crowded")
    buckets = reduce(DataFrame.union, finalized)
    left_df = buckets.filter("probes").select(
        *_BUCKET_KEYS, col("text").alias(*left.columns)
    )
    right_df = buckets.filter("NOT probes").select(
        *_BUCKET_KEYS, col("text").alias(*right.columns)
    )
    return left_df.join(right_df, _BUCKET_KEYS).drop(*_BUCKET_KEYS)


def explode_segments(df: DataFrame, max_distance: int) -> DataFrame:
    """Bucket each ``rest`` by its segments (index side) or candidate substrings (probe side).

    ``n_indexed`` is the length of ``rest`` on the index side. Some intact segment has at most as
    many edits before it as there are segments before it, and likewise after it, which bounds its
    shift.
    """
    n_segments = max_distance + 1
    segment_shifts = [
        {"segment": str(segment), "shift": str(shift)}
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
    ]
    start = f"(n_indexed * segment div {n_segments})"
    segments = df.select("*", explode_rows(*segment_shifts)).selectExpr(
        "*",
        f"int({start} + shift) AS start",
        f"int(n_indexed * (segment + 1) div {n_segments} - {start}) AS size",
    )
    shift_in_range = (
        f"abs(length(rest) - n_indexed - shift) <= {max_distance} - segment"
    )
    valid_segments = segments.filter(
        f"if(probes, {shift_in_range}, shift = 0) AND start BETWEEN 0 AND length(rest) - size"
    )
    return valid_segments.selectExpr(
        "text",
        "probes",
        "overlay(rest PLACING '' FROM start + 1 FOR size) AS rest",
        "xxhash64(bucket, n_indexed, segment, substr(rest, start + 1, size)) AS bucket",
        "n_indexed - size AS n_indexed",
    ).distinct()


def _classify_buckets(df: DataFrame, max_distance: int) -> DataFrame:
    """Keep buckets with rows from both sides, and flag those to split again as ``crowded``."""
    sizes = df.groupBy(*_BUCKET_KEYS).agg(
        *named(
            n_texts="count(*)",
            n_pairs="double(count_if(probes)) * count_if(NOT probes)",
        )
    )
    # A remainder no longer than max_distance matches any other, so splitting it prunes nothing.
    needs_split = f"n_indexed > {max_distance} AND n_pairs > {PAIRS_PER_TEXT} * n_texts AS crowded"
    return skew_safe_join(
        df,
        sizes.filter("n_pairs > 0").selectExpr(*_BUCKET_KEYS, needs_split),
        _BUCKET_KEYS,
    )
