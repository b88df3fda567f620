"""Near-duplicate clustering with Order MinHash candidates and banded alignment verification.

Two texts are linked if they share a signature and their alignment meets the threshold. Clusters
(``class_id``) are the connected components. Buckets are never capped or sampled, but their pairs
are never fully enumerated either:

1. Texts with identical words are collapsed into one node.
2. Each bucket member is aligned with the bucket's leader, unless other leaders already connect the
   two. If the remaining members then fall in one cluster, the bucket is resolved, whatever its size.
3. Shingle frequencies are counted over the texts in unresolved buckets. If frequent shingles do not
   cover enough of a text, it can only match the few texts that share its rare shingles. This
   resolves texts that contain a common passage, and templated pages with their own content.
4. The remaining texts are pure boilerplate. They are compared with new leaders for as long as that
   merges many clusters, and then with each other in tiles of bounded size.

The first three steps are linear in the amount of text.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_sort, coalesce, col, struct

from chaincrew.functions.expressions import named
from chaincrew.llm import order_minhash
from chaincrew.llm.arrays import (
    lengths_to_offsets,
    from_flat,
    item_row_indices,
    item_positions,
    run_offsets,
)
from chaincrew.llm.components import EDGE_SCHEMA, find_components
from chaincrew.llm.corpus import text_hash, select_texts
from chaincrew.llm.near_tiles import BlockLimits, link_in_tiles
from chaincrew.llm.sieve import split_by_id_filter
from chaincrew.llm.tasks import map_chunks
from chaincrew.llm.words import Words, iter_text_chunks
from chaincrew.operators.joins import skew_safe_join
from chaincrew.sources.workspace import materialize

# Compare each text with this many leaders first, then skip any others already in its cluster.
_FIRST_LEADERS = 8
# Run another leader round only if the previous one left at most this fraction of the clusters.
_REPEAT_ROUND_RATIO = 0.8
# A run of consecutive shingles in a text, represented by its last shingle and that one's position.
_SHINGLE_RUN_SCHEMA = """node long, class_id long, text long, n_words long,
    place long, shingle long, run_words long, is_stock boolean"""


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and candidate generation settings for near-duplicate detection.

    With 40 signatures of three minima, a duplicate of a few hundred words is missed (shares no
    signature) about 1 in 100,000 times if 5% of its words were changed. At 10%, which is close to
    the threshold, it is missed 1 in 20 times. A shingle is rare if it occurs at most ``rare_count``
    times among the unresolved texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_signatures: int = 40
    n_minima: int = 3
    rare_count: int = 16
    tiling: BlockLimits = BlockLimits()


def group_near_duplicates(
    docs: DataFrame, rules: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the lowest id in its cluster) and ``kept`` flag.

    The full text is lowercased and split into words on ASCII whitespace. A text shorter than one
    shingle only matches texts with identical words; null and blank texts form one cluster.
    Duplicate rows get the same result. Rows with a null id are not clustered: they have a null
    ``class_id`` and are kept. If an id has several different texts, the edges of all of them count
    for that id.
    """
    texts = select_texts(docs)
    schema = "doc_id long, fingerprint binary, signatures array<long>"
    sketches = materialize(
        map_chunks(texts, partial(_compute_signatures, rules), schema), "sketches"
    )
    grouped = sketches.filter("doc_id IS NOT NULL").groupBy("fingerprint")
    nodes = materialize(
        grouped.agg(*named(node="min(doc_id)", buckets="first(signatures)")), "nodes"
    )
    clusters = _cluster_buckets(nodes, texts, rules)
    cluster_lookup = nodes.join(clusters, "node", "left").selectExpr(
        "fingerprint", "coalesce(component, node) AS class_id"
    )
    assigned = sketches.select("doc_id", "fingerprint").join(
        cluster_lookup, "fingerprint", "left"
    )
    return assigned.selectExpr(
        "doc_id",
        "if(doc_id IS NULL, NULL, class_id) AS class_id",
        "coalesce(doc_id = class_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rules: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows ``group_near_duplicates`` keeps, with all columns, deduplicating repeats."""
    by_id = group_near_duplicates(docs, rules).groupBy("doc_id")
    id_stats = by_id.agg(*named(stays="bool_or(kept)", n_rows="count(*)"))
    flagged = materialize(id_stats.filter("NOT stays OR n_rows > 1"), "doubtful")
    candidates, unaffected = split_by_id_filter(docs, flagged.select("doc_id"))
    doc_id = col("doc_id").cast("long")
    keyed = candidates.select(
        doc_id,
        # Partition null ids by text hash. The anti join and deduplication below share one shuffle.
        coalesce(doc_id, text_hash()).alias("key"),
        text_hash(),
        struct("*").alias("row"),
    )
    dropped_ids = flagged.filter("NOT stays").selectExpr("doc_id AS leaving_id")
    is_dropped = (col("key") == col("leaving_id")) & col("doc_id").isNotNull()
    retained = keyed.join(dropped_ids, is_dropped, "left_anti")
    return unaffected.union(
        retained.dropDuplicates(["key", "text_hash"]).select("row.*")
    )


def _cluster_buckets(
    nodes: DataFrame, texts: DataFrame, rules: NearDedupConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has at least one edge."""
    unresolved = _filter_mixed_buckets(nodes.selectExpr("*", "node AS class_id"))
    words = _load_word_hashes(unresolved, texts)
    clusters = _merge_with_leaders(unresolved, words, rules)
    unresolved = _filter_mixed_buckets(_remaining_followers(unresolved, clusters))
    if unresolved.isEmpty():
        return clusters
    pairs, boilerplate = _split_by_shingle_frequency(unresolved, words, rules)
    min_clusters = 2 * rules.tiling.block_texts
    max_clusters = math.inf
    while (
        min_clusters
        < (n_clusters := boilerplate.select("class_id").distinct().count())
        <= max_clusters
    ):
        unresolved = _filter_mixed_buckets(boilerplate)
        max_clusters = _REPEAT_ROUND_RATIO * n_clusters
        clusters = find_components(
            _verify(_pair_with_leaders(unresolved), words, rules).union(clusters)
        )
        boilerplate = _remaining_followers(unresolved, clusters)
    edges = _verify(pairs, words, rules).union(clusters)
    if n_clusters > 1:
        alignment_args = rules.shingle_words, rules.threshold
        edges = edges.union(
            link_in_tiles(boilerplate, words, *alignment_args, rules.tiling)
        )
    return find_components(edges)


def _filter_mixed_buckets(nodes: DataFrame) -> DataFrame:
    """Restrict each node's ``buckets`` to those that span more than one cluster.

    ``leaders`` holds the lowest node of each such bucket, and ``followed`` the buckets led by
    another node.
    """
    entries = nodes.selectExpr("node", "class_id", "explode(buckets) AS bucket")
    bucket_stats = entries.groupBy("bucket").agg(
        *named(leader="min(node)", mixed="min(class_id) < max(class_id)")
    )
    aggregations = named(
        buckets="collect_set(bucket)",
        leaders="collect_set(leader)",
        followed="collect_set(bucket) FILTER (WHERE node <> leader)",
    )
    mixed = skew_safe_join(entries, bucket_stats.filter("mixed"), "bucket")
    return materialize(
        mixed.groupBy("node", "class_id").agg(*aggregations), "unsettled"
    )


def _merge_with_leaders(
    unresolved: DataFrame, words: DataFrame, rules: NearDedupConfig
) -> DataFrame:
    """Cluster nodes with their matching leaders, skipping redundant pairs within a cluster."""
    first_leaders = F.slice(array_sort("leaders"), 1, _FIRST_LEADERS)
    initial_pairs, deferred_pairs = (
        _pair_with_leaders(unresolved.withColumn("leaders", leaders))
        for leaders in (first_leaders, array_except("leaders", first_leaders))
    )
    clusters = find_components(_verify(initial_pairs, words, rules))
    for side in ("source", "target"):
        deferred_pairs = deferred_pairs.join(
            clusters.toDF(side, f"{side}_class"), side, "left"
        )
    unlinked = deferred_pairs.filter(
        "coalesce(source_class <> target_class, true)"
    ).select("source", "target")
    if unlinked.isEmpty():
        return clusters
    return find_components(_verify(unlinked, words, rules).union(clusters))


def _pair_with_leaders(unresolved: DataFrame) -> DataFrame:
    return unresolved.selectExpr(
        "node AS source", "explode(array_remove(leaders, node)) AS target"
    )


def _remaining_followers(unresolved: DataFrame, clusters: DataFrame) -> DataFrame:
    """Update each node's cluster and drop the buckets it leads, as it has been checked against them."""
    return unresolved.join(clusters, "node", "left").selectExpr(
        "node",
        "coalesce(component, node) AS class_id",
        "followed AS buckets",
        "leaders",
    )


def _load_word_hashes(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize word hashes for the small subset of nodes that need to be compared."""

    def hash_chunk(part: pa.RecordBatch) -> dict:
        hashes, offsets = _hash_words(part["text"])
        return {
            "node": part["doc_id"],
            "words": from_flat(hashes.astype(np.uint32), offsets),
        }

    candidates, _ = split_by_id_filter(texts, nodes.select("node"))
    hashed = map_chunks(candidates, hash_chunk, "node long, words binary")
    return materialize(hashed.join(nodes, "node", "left_semi").distinct(), "compared")


def _verify(pairs: DataFrame, words: DataFrame, rules: NearDedupConfig) -> DataFrame:
    """Return the ``source`` and ``target`` pairs whose alignment meets the threshold."""

    def align(part: pa.RecordBatch) -> dict:
        text_pairs = zip(
            *[_unpack_word_hashes(part[f"{side}_words"]) for side in sides], strict=True
        )
        size = rules.shingle_words
        threshold = rules.threshold
        is_match = [
            order_minhash.meets_alignment_threshold(a, b, size, threshold)
            for a, b in text_pairs
        ]
        return {side: part[side].filter(is_match) for side in sides}

    sides = ("source", "target")
    for side in sides:
        pairs = pairs.join(words.toDF(side, f"{side}_words"), side)
    # Skip pairs whose lengths differ too much to match.
    n_words = "length(source_words) div 4, length(target_words) div 4"
    min_words = (
        f"greatest({rules.threshold} * greatest({n_words}), {rules.shingle_words})"
    )
    comparable = pairs.filter(f"least({n_words}) >= {min_words}")
    return map_chunks(comparable, align, EDGE_SCHEMA, sized_by="source_words")


def _split_by_shingle_frequency(
    unresolved: DataFrame, words: DataFrame, rules: NearDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs from rare shingles, and nodes that could match on common ones alone.

    A match requires shared shingles that cover enough of both texts, so every match is covered by
    at least one of the two results.
    """
    node_words = unresolved.select("node", "class_id").join(words, "node")
    runs = map_chunks(
        node_words,
        partial(_build_shingle_runs, rules),
        _SHINGLE_RUN_SCHEMA,
        sized_by="words",
    )
    runs = materialize(runs, "shingle-runs")
    shingle_stats = runs.groupBy("shingle").agg(
        *named(
            mixed="any(is_stock) OR min(class_id) < max(class_id)",
            rare=f"NOT any(is_stock) AND count(*) <= {rules.rare_count}",
        )
    )
    size = rules.shingle_words
    text_partition = "PARTITION BY node, text"
    ordered_window = f"OVER ({text_partition} ORDER BY place)"
    prev_common_pos = f"lag(if(rare, NULL, place)) IGNORE NULLS {ordered_window}"
    increments = skew_safe_join(
        runs, shingle_stats.filter("mixed").drop("mixed"), "shingle"
    ).selectExpr(
        "*",
        f"least(run_words, place - lag(place) {ordered_window}) AS step",
        f"if(rare, 0, least(run_words, place - {prev_common_pos})) AS common_step",
        f"row_number() {ordered_window} = 1 AS is_first",
    )
    coverage = increments.selectExpr(
        *("node", "class_id", "text", "shingle", "rare", "is_first"),
        f"n_words * {rules.threshold} AS needed",
        f"sum(step) OVER ({text_partition}) AS n_shared",
        f"sum(common_step) OVER ({text_partition}) AS n_common",
    )
    candidates = materialize(
        coverage.filter("n_shared >= needed AND (rare OR is_first)"), "linkable"
    )
    a, b = (candidates.filter("rare").alias(side) for side in "ab")
    joined = a.join(b, "shingle").filter("a.class_id < b.class_id")
    shortfall = "greatest(a.needed, b.needed) - least(a.n_common, b.n_common)"
    pairs = joined.groupBy(
        *named(source="a.node", target="b.node"), "a.text", "b.text"
    ).agg(*named(possible=f"{size} * count(*) >= min({shortfall})"))
    boilerplate = unresolved.join(
        candidates.filter("n_common >= needed"), "node", "left_semi"
    )
    return pairs.filter("possible").select("source", "target"), boilerplate


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes = []
    n_words = np.zeros(len(texts), np.int64)
    for text_indices, chunks in iter_text_chunks(texts):
        words = Words.between_spaces(pc.utf8_lower(chunks))
        hashes.append(words.hashes())
        np.add.at(n_words, text_indices, np.diff(words.bounds))
    return np.concatenate(hashes), lengths_to_offsets(n_words)


def _unpack_word_hashes(words: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint32) for packed in words.to_pylist()]


def _compute_signatures(rules: NearDedupConfig, part: pa.RecordBatch) -> dict:
    hashes, offsets = _hash_words(part["text"])
    texts = np.split(hashes, offsets[1:-1])
    size = rules.shingle_words
    multipliers = order_minhash.make_hash_multipliers(rules.n_signatures)

    def sketch_text(words: np.ndarray) -> np.ndarray:
        shingles = order_minhash.hash_shingles(words.astype(np.uint32), size)
        return order_minhash.order_minhash_signatures(
            shingles, multipliers, rules.n_minima
        ).view(np.int64)

    return {
        "doc_id": part["doc_id"],
        "fingerprint": list(map(xxhash.xxh128_digest, texts)),
        "signatures": [
            sketch_text(words) if len(words) >= size else [] for words in texts
        ],
    }


def _build_shingle_runs(rules: NearDedupConfig, part: pa.RecordBatch) -> dict:
    """Return one row per shingle, collapsing each run of boilerplate shingles into a single row.

    A shingle is boilerplate (``is_stock``) if it is frequent and spans several clusters within this
    chunk alone. Each is still emitted once on its own, so that the flag propagates to its
    occurrences in other chunks.
    """
    texts = _unpack_word_hashes(part["words"])
    sequences = [
        order_minhash.hash_shingles(words, rules.shingle_words) for words in texts
    ]
    shingles = np.concatenate(sequences)
    offsets = lengths_to_offsets(list(map(len, sequences)))
    _, first_index, inverse, counts = np.unique_all(shingles)
    rows = item_row_indices(offsets)
    indices = np.arange(len(shingles))
    cluster_ids = part["class_id"].to_numpy()[rows]
    is_mixed = (
        np.bincount(inverse, cluster_ids != cluster_ids[first_index][inverse]) > 0
    )
    is_boilerplate = (is_mixed & (counts > rules.rare_count))[inverse]
    runs = run_offsets(
        np.where(is_boilerplate & (indices != first_index[inverse]), -1 - rows, indices)
    )
    run_ends = runs[1:] - 1
    return {
        "node": part["node"].take(rows[run_ends]),
        "class_id": cluster_ids[run_ends],
        "text": np.array([xxhash.xxh64_intdigest(words) >> 1 for words in texts])[
            rows[run_ends]
        ],
        "n_words": np.array(list(map(len, texts)))[rows[run_ends]],
        "place": item_positions(offsets)[run_ends],
        "shingle": shingles[run_ends].view(np.int64),
        "run_words": np.diff(runs) + rules.shingle_words - 1,
        "is_stock": is_boilerplate[run_ends],
    }
