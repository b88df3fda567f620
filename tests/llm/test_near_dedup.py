"""Tests for near deduplication against a brute-force alignment of all pairs."""

import itertools
import random
import time
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from chaincrew.llm import near_dedup, order_minhash
from chaincrew.llm.components import find_components
from chaincrew.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from chaincrew.llm.near_tiles import BlockLimits, pack_blocks, build_tiles
from chaincrew.llm.order_minhash import (
    ShingleBitmapIndex,
    meets_alignment_threshold,
    count_banded_matches,
    make_hash_multipliers,
    hash_shingles,
    order_minhash_signatures,
)
from chaincrew.operators.sizing import TASK_LIMIT_SETTING
from tests.llm.samples import EDGE_CASE_ROWS, bag, documents, edited, prose
from tests.support import settings


def get_seeded_words(a, b, shingle_size=5):
    """Return the words of ``a`` covered by a shingle that also occurs in ``b``."""
    shingles = {
        tuple(b[i : i + shingle_size]) for i in range(len(b) - shingle_size + 1)
    }
    starts = [i for i in range(len(a)) if tuple(a[i : i + shingle_size]) in shingles]
    return [
        a[i]
        for i in sorted({start + n for start in starts for n in range(shingle_size)})
    ]


def lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for a_item in a:
        prev_row, row = row, [0]
        for j, b_item in enumerate(b):
            row.append(
                prev_row[j] + 1 if a_item == b_item else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def is_near_duplicate(a, b, shingle_size=5):
    """Return whether the best alignment of seeded words covers at least 80% of the longer text."""
    threshold = 4 * max(len(a), len(b))
    seeded_a = get_seeded_words(a, b, shingle_size)
    if a == b or 5 * len(seeded_a) < threshold:
        return a == b
    return 5 * lcs_length(seeded_a, get_seeded_words(b, a, shingle_size)) >= threshold


def brute_force(rows):
    words = {doc_id: text.lower().split() for doc_id, text in rows}
    classes = {doc_id: doc_id for doc_id in words}
    for a, b in itertools.combinations(words, 2):
        if classes[a] != classes[b] and is_near_duplicate(words[a], words[b]):
            low, high = sorted((classes[a], classes[b]))
            classes = {
                doc_id: low if label == high else label
                for doc_id, label in classes.items()
            }
    return Counter(
        (doc_id, label, doc_id == label) for doc_id, label in classes.items()
    )


def fill_template(seed, n_fields, field_words, n_values):
    """Build a page with 12 fixed words before each field, which takes one of ``n_values`` values."""
    rng = random.Random(seed)
    values = [f"{field}/{rng.randrange(n_values)}" for field in range(n_fields)]
    fields = [" ".join(f"{value}/{n}" for n in range(field_words)) for value in values]
    return " ".join(f"{prose(index, 12)} {field}" for index, field in enumerate(fields))


@pytest.fixture(scope="module")
def tangle():
    """Return a corpus of hard cases and its brute-force duplicate classes.

    Covers copies on both sides of the threshold, a chain of edits, a shared passage, templated
    pages and swapped halves.
    """
    base = prose("base", 100)
    passage = prose("passage", 70)
    texts = [base, base.upper(), *[edited(base, n, 1 + n % 4) for n in range(60)]]
    texts += [" ".join(base.split()[:-n] + prose(n, n).split()) for n in range(17, 25)]
    texts += itertools.accumulate(range(15), edited, initial=prose("chain", 60))
    texts += [f"{passage} {prose(n, 5 + n)}" for n in range(60)]
    texts += [fill_template(n, 6, 9, 4) for n in range(40)]
    texts += [f"{prose('a')} {prose('b')}", f"{prose('b')} {prose('a')}"]
    texts += ["la " * n for n in (30, 34, 60)] + [prose(n) for n in range(20)]
    random.Random(0).shuffle(texts)
    # The last three are near duplicates, but all their bucket leaders are earlier, dissimilar texts.
    texts += [
        f"{prose('shadow', 70)} {prose(-n, 20 if n < 25 else 5)}" for n in range(28)
    ]
    rows = list(enumerate(texts))
    return rows, brute_force(rows)


@pytest.fixture
def work(monkeypatch):
    """Count the pairs aligned outside tiles, the texts sent to tiles and the links found there."""
    counts = Counter()
    verify = near_dedup._verify
    link_in_tiles = near_dedup.link_in_tiles

    def spy_verify(pairs, *args):
        counts["pairs"] += pairs.count()
        return verify(pairs, *args)

    def spy_link_in_tiles(nodes, *args):
        links = link_in_tiles(nodes, *args)
        counts.update(tiled_texts=nodes.count(), tile_links=links.count())
        return links

    monkeypatch.setattr(near_dedup, "_verify", spy_verify)
    monkeypatch.setattr(near_dedup, "link_in_tiles", spy_link_in_tiles)
    return counts


_ALIGNMENT_COLUMNS = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from("ab" + "=" * 6)), max_size=40
)


@hypothesis_settings(max_examples=500, deadline=None)
@given(_ALIGNMENT_COLUMNS, st.sampled_from([3, 8, 100]))
def test_banded_alignment_is_exact(columns, strip_size):
    a, b = (
        [9, 9] + [item for item, side in columns if side != other] for other in "ba"
    )
    short, long = (np.array(side, np.uint32) for side in sorted((a, b), key=len))
    with patch.object(order_minhash, "_STRIP", strip_size):
        assert meets_alignment_threshold(long, short, 2, 0.8) == is_near_duplicate(
            a, b, 2
        )
        max_matches = lcs_length(a, b)
        assert count_banded_matches(short, long, 0) <= max_matches
        assert (
            count_banded_matches(short, long, len(short) - max_matches) == max_matches
        )


@pytest.mark.parametrize(("moved", "expected"), [(30_000, True), (34_000, False)])
def test_long_text_with_moved_block_aligns_within_time_limit(moved, expected):
    words = np.random.default_rng(0).integers(0, 2**32, 160_000, np.uint32)
    start = time.process_time()
    assert meets_alignment_threshold(words, np.roll(words, moved), 5, 0.8) == expected
    assert time.process_time() - start < 15


def test_bitmap_index_counts_seeded_words_for_multiple_texts():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 4, 3 + n % 20, np.uint32) for n in range(200)]
    indices = np.array([0, 5, 63, 130, 199])
    words = rng.integers(0, 5, 30, np.uint32)
    expected = [
        len(get_seeded_words(words.tolist(), texts[n].tolist(), 3)) for n in indices
    ]
    assert ShingleBitmapIndex(texts, 3).n_seeded(words, indices).tolist() == expected


def test_signatures_reflect_similarity_order_and_repetition():
    def collision_rate(a, b):
        sketches = [
            order_minhash_signatures(
                hash_shingles(np.uint32(w), 5), make_hash_multipliers(4000), 4
            )
            for w in (a, b)
        ]
        return np.equal(*sketches).mean()

    words = np.random.default_rng(0).integers(0, 2**32, 1004)
    assert collision_rate(words, words[:804]) == pytest.approx(0.8**4, abs=0.03)
    assert collision_rate(words, np.roll(words, 502)) == pytest.approx(
        2 * 0.5**4, abs=0.03
    )
    assert collision_rate(words[:200], np.tile(words[:200], 3)) < 0.05


def test_classes_match_brute_force(spread_out, tangle):
    rows, expected = tangle
    assert bag(group_near_duplicates(documents(spread_out, rows))) == expected


def test_deferring_leaders_preserves_all_links(spark, tangle, monkeypatch):
    rows, expected = tangle
    monkeypatch.setattr(near_dedup, "_FIRST_LEADERS", 1)
    assert bag(group_near_duplicates(documents(spark, rows))) == expected


def test_tiles_find_links_missed_by_leaders(spark, tangle, work):
    rows, expected = tangle
    config = NearDedupConfig(rare_count=0, tiling=BlockLimits(block_words=500))
    assert bag(group_near_duplicates(documents(spark, rows), config)) == expected
    assert work["tile_links"] > 0


def test_new_leaders_are_compared_before_tiling_many_blocks(spark, tangle, work):
    rows, expected = tangle
    config = NearDedupConfig(rare_count=0, tiling=BlockLimits(block_texts=7))
    assert bag(group_near_duplicates(documents(spark, rows), config)) == expected
    assert work["tile_links"] == 0


def test_rare_shingles_find_links_missed_by_leaders(spark, tangle, work):
    rows, expected = tangle
    assert (
        bag(
            group_near_duplicates(
                documents(spark, rows), NearDedupConfig(rare_count=999)
            )
        )
        == expected
    )
    assert work["tiled_texts"] == 0


def test_shared_passage_is_combined_before_shuffle_without_losing_shingles():
    texts = [
        np.r_[1000 + n, :100, 2000 + n].astype(np.uint32).tobytes() for n in range(50)
    ]
    batch = pa.record_batch({"node": range(50), "class_id": range(50), "words": texts})
    runs = near_dedup._build_shingle_runs(NearDedupConfig(), batch)
    assert (
        len(runs["shingle"]) == 98 + 49 * 3
        and len({*runs["shingle"][runs["is_stock"]]}) == 96
    )
    assert np.bincount(runs["class_id"], runs["run_words"] - 4).tolist() == [98] * 50


def test_groups_only_lightly_edited_copies(spark):
    edit_pcts, rows = (3, 5, 30), []
    for n in range(300):
        text = prose(n, 300)
        rows += [(n, text), (1000 + n, edited(text, n, 3 * edit_pcts[n % 3]))]
    classes = dict(
        bag(group_near_duplicates(documents(spark, rows)), "doc_id", "class_id").keys()
    )
    match_counts = Counter(
        edit_pcts[n % 3] for n in range(300) if classes[1000 + n] == n
    )
    assert match_counts == {3: 100, 5: 100} and len({*classes.values()}) == 400


def test_large_group_avoids_all_pairs_comparison(spark, work):
    base = prose("base", 200)
    passage = prose("passage", 60)
    rows = [
        (n, edited(base, n) if n < 500 else f"{passage} {prose(n, 30)}")
        for n in range(1000)
    ]
    class_sizes = bag(group_near_duplicates(documents(spark, rows)), "class_id")
    assert class_sizes == {(0,): 500} | {(n,): 1 for n in range(500, 1000)}
    assert work["tiled_texts"] == 0 and work["pairs"] < 10 * len(rows)


@pytest.mark.parametrize(
    ("field_words", "n_values", "all_alike"), [(1, 6, True), (9, 2000, False)]
)
def test_templated_pages_scale_linearly(spark, work, field_words, n_values, all_alike):
    rows = [(n, fill_template(n, 10, field_words, n_values)) for n in range(1000)]
    shuffle_sizes = []
    for n_pages in (250, 1000):
        n_kept = (
            group_near_duplicates(documents(spark, rows[:n_pages]))
            .filter("kept")
            .count()
        )
        assert n_kept == (1 if all_alike else n_pages)
        assert work["tiled_texts"] == 0 and work["pairs"] < 20 * n_pages
        shuffle_sizes.append(
            n_pages * NearDedupConfig().n_signatures + work.pop("pairs")
        )
    assert shuffle_sizes[1] <= 5 * shuffle_sizes[0]


def test_tiles_are_bounded_in_size_and_built_only_for_candidates(spark):
    # Bucket 0 holds one large class and a singleton. Every other bucket holds two classes.
    nodes = spark.range(400).selectExpr(
        "id AS node",
        "if(id < 199, 0, id) AS class_id",
        "array(if(id < 200, 0, id div 2)) AS buckets",
        "array(if(id < 200, 0, id div 2)) AS leaders",
    )
    words = spark.range(400).selectExpr(
        "id AS node", "binary(repeat('word', 9)) AS words"
    )
    blocks = pack_blocks(nodes, words, BlockLimits(block_texts=10))
    sizes = bag(blocks.selectExpr("size(words)"))
    assert sizes == {(10,): 40} and build_tiles(blocks).count() == 40


def test_deduplicates_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, edited(prose(0, 30_000), 1, 300))]
    docs = documents(spark, rows, clashing=True)
    duplicate_of = {2: 1, 3: 1, 5: 4, 2**62: 9}
    expected = Counter(
        (i, duplicate_of.get(i, i), i not in duplicate_of) for i, _ in rows
    )
    assert bag(group_near_duplicates(docs)) == expected
    assert bag(drop_near_duplicates(docs)) == {
        row: 1 for row in bag(docs) if row[0] not in duplicate_of
    }


@pytest.mark.parametrize("task_limit", ["1000", "0"])
def test_connected_components_in_single_task_and_distributed_modes(spark, task_limit):
    path = random.Random(0).sample(range(10, 40), 30)
    links = spark.createDataFrame(
        [*itertools.pairwise(path), (2, 1), (5, 5)], "source long, target long"
    )
    with settings(spark, {TASK_LIMIT_SETTING: task_limit}):
        assert dict(find_components(links).collect()) == dict.fromkeys(path, 10) | {
            1: 1,
            2: 1,
            5: 5,
        }
