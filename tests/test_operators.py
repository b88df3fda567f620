"""Tests for the distributed operators against brute-force implementations on skewed data."""

import math
import random
import statistics

import numpy as np
import pytest

from chaincrew.operators.clustering import k_means, standardize
from chaincrew.operators.fuzzy import candidate_pairs, fuzzy_join, explode_segments
from chaincrew.operators.graphs import connected_components, page_rank, shortest_paths
from chaincrew.operators.intervals import (
    SPAN_KEYS,
    explode_interval_spans,
    explode_position_spans,
)
from chaincrew.operators.neighbors import nearest_neighbors
from chaincrew.operators.ordered import BLOCK_COLUMN, Ordering, exact_median, rank_rows
from chaincrew.operators.sizing import TASK_LIMIT_SETTING
from tests import brute_force
from tests.support import assert_rows_equal, settings, tuples

FACTORS = ("offense", "defense", "location")


@pytest.fixture
def lopsided(spread_out):
    """Return a skewed DataFrame with half its rows in one group and with tied and null values."""
    return spread_out.range(600).selectExpr(
        "if(id % 2 = 0, 0, id % 14) AS unit",
        "hash(id) AS moment",
        "nullif(pmod(hash(id, 1), 5), 3) AS x",
    )


@pytest.mark.parametrize("keys", [["unit"], []])
def test_split_windows_match_native_windows(lopsided, keys):
    ordering = Ordering(keys, ["moment"])
    blocks_df = ordering.split(lopsided)
    assert blocks_df.filter("unit = 0").select(BLOCK_COLUMN).distinct().count() > 2
    window = f"PARTITION BY {', '.join(keys) or 'unit < 0'} ORDER BY moment"
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    for actual_df, native_expr in (
        (ordering.number(blocks_df, "y"), f"row_number() OVER ({window})"),
        (ordering.previous(blocks_df, y="x"), f"lag(x) OVER ({window})"),
        (ordering.following(blocks_df, y="x"), f"lead(x) OVER ({window})"),
        (
            ordering.totals_before(blocks_df, y="x"),
            f"coalesce(sum(x) OVER ({window} {window_frame}), 0)",
        ),
    ):
        assert tuples(actual_df, "moment", "y") == tuples(
            lopsided.selectExpr("moment", native_expr)
        )


def test_ranks_and_medians_handle_many_ties(lopsided):
    df = lopsided.dropna()
    expected_df = df.selectExpr(
        "moment", "rank() OVER (PARTITION BY unit ORDER BY x) AS place"
    )
    assert tuples(rank_rows(df, ["unit"], ["x"], "place"), "moment", "place") == tuples(
        expected_df
    )
    for column in ("x", "moment"):
        groups = brute_force.group_by(tuples(df, "unit", column), lambda row: row[0])
        medians = [
            (unit, statistics.median(x for _, x in rows))
            for unit, rows in groups.items()
        ]
        assert sorted(tuples(exact_median(df, ["unit"], column, "median"))) == sorted(
            medians
        )


def test_span_join_matches_each_covering_interval_once(spark):
    size = 21
    bounds = [
        (start, end) for start in range(size) for end in range(start + 1, size + 1)
    ]
    intervals_df = explode_interval_spans(
        spark.createDataFrame(bounds, "a long, b long"), "a", "b"
    )
    positions_df = explode_position_spans(spark.range(size), "id", str(size))
    matches = tuples(intervals_df.join(positions_df, list(SPAN_KEYS)), "a", "b", "id")
    assert_rows_equal(
        matches, [(a, b, position) for a, b in bounds for position in range(a, b)]
    )


def _generate_matchups(group_id, n_teams, n_games):
    rng = random.Random(group_id)
    names = ["hub"] * (n_teams // 2) + [f"team: {n}" for n in range(n_teams)]
    return [
        {"part": group_id, "offense": rng.choice(names), "defense": rng.choice(names)}
        | {"location": rng.choice(["home", "away"]), "value": rng.gauss(0.3, 0.2)}
        for _ in range(n_games)
    ]


def test_distributed_page_rank_matches_single_task_result(spark):
    pairs = [(0, a, b) for a, b in ["ab", "ab", "ac", "bc", "ca", "da", "cf"]]
    edges_df = spark.createDataFrame(pairs, "part int, source string, target string")
    nodes_df = spark.createDataFrame(
        [(0, name) for name in "abcdef"], "part int, node string"
    )
    expected = tuples(page_rank(nodes_df, edges_df, ["part"], damping=0.1))
    with settings(spark, {TASK_LIMIT_SETTING: "1"}):
        assert_rows_equal(
            tuples(page_rank(nodes_df, edges_df, ["part"], damping=0.1)), expected
        )


def test_connected_components_of_long_chain_star_and_self_loop(spread_out):
    pairs = [(f"c{n}", f"c{n + 1}") for n in range(400)] + [
        ("hub", f"s{n}") for n in range(200)
    ]
    pairs += [("x", "x"), ("y", "z"), ("z", "y")]
    edges_df = spread_out.createDataFrame(pairs, "source string, target string")
    assert_rows_equal(
        tuples(connected_components(edges_df, [])), brute_force.components(pairs)
    )


def test_shortest_paths_minimize_hops_and_break_ties_by_name(spark):
    pairs = [
        tuple(pair) for pair in ["ac", "ab", "bd", "cd", "de", "ef", "fa", "cf", "za"]
    ]
    edges_df = spark.createDataFrame(pairs, "source string, target string")
    actual = tuples(shortest_paths(edges_df, spark.sql("SELECT 'a' AS node"), []))
    assert actual == [
        ("a", 0, None),
        *zip("bcdef", [1, 1, 2, 3, 2], "aabdc", strict=True),
    ]


@pytest.mark.parametrize(
    ("distance", "pairs_per_text"), [(2, 16), (2, 0), (1, 0), (3, 1), (0, 0)]
)
def test_fuzzy_join_returns_exactly_the_pairs_within_edit_distance(
    spread_out, monkeypatch, distance, pairs_per_text
):
    monkeypatch.setattr("chaincrew.operators.fuzzy.PAIRS_PER_TEXT", pairs_per_text)
    rng = random.Random(1)
    left, right = (
        {"".join(rng.choices("abé𝔘", k=rng.randint(0, 7))) for _ in range(80)}
        for _ in range(2)
    )
    left |= {f"{text[2:]} st {text[:2]}" for text in left}
    right |= {f"{text[3:]} st{text[:3]}" for text in right}
    unmatched = [None, "long " * 50_000]
    actual_df = fuzzy_join(
        spread_out.createDataFrame(
            [(text,) for text in [*left, *left, *unmatched]], "a string"
        ),
        spread_out.createDataFrame([(text,) for text in [*right, None]], "b string"),
        distance,
    )
    pair_distances = [
        (a, b, brute_force.edit_distance(a, b)) for a in left for b in right
    ]
    assert_rows_equal(
        tuples(actual_df), [row for row in pair_distances if row[2] <= distance]
    )


def test_index_row_count_is_independent_of_name_length(spark):
    names_df = spark.range(1, 4).selectExpr(
        "repeat(md5(string(id)), int(pow(8, id - 1))) AS text"
    )
    input_df = names_df.selectExpr(
        "*", "explode(array(NULL, -2, -1, 0, 1, 2)) AS gap"
    ).selectExpr(
        "text",
        "gap IS NOT NULL AS probes",
        "text AS rest",
        "0L AS bucket",
        "length(text) + coalesce(gap, 0) AS n_indexed",
    )
    counts_df = explode_segments(input_df, 2).groupBy("text", "probes").count()
    assert tuples(counts_df, "probes", "count") == [(False, 3)] * 3 + [(True, 19)] * 3


def test_common_suffix_does_not_produce_cartesian_product(spark):
    names_df = spark.range(3000).selectExpr(
        "left(md5(string(id)), 7) || ' state university' AS a"
    )
    misspelled_df = names_df.selectExpr("overlay(a PLACING '#' FROM 3) AS b")
    pairs_df = candidate_pairs(misspelled_df, names_df, 2)
    assert pairs_df.count() < 60 * 3000
    assert (
        pairs_df.filter("levenshtein(a, b) = 1").select("a").distinct().count() == 3000
    )


@pytest.mark.parametrize(
    ("n_points", "few_boxes"), [(1, 4096), (4, 4096), (1500, 4096), (700, 0)]
)
def test_nearest_neighbors_are_exact_with_duplicates_and_outliers(
    spread_out, monkeypatch, n_points, few_boxes
):
    monkeypatch.setattr("chaincrew.operators.neighbors._BROADCAST_BOXES", few_boxes)
    values = np.random.default_rng(2).standard_t(2, size=(n_points, 3))
    values[: n_points // 3] = 0.25
    points = [(n // 2, n % 2, *point) for n, point in enumerate(values.tolist())]
    points_df = spread_out.createDataFrame(
        points, "owner int, turn int, x double, y double, z double"
    )
    actual_df = nearest_neighbors(
        points_df, ["owner", "turn"], ["x", "y", "z"], "owner", k=5
    )
    expected = []
    for owner, turn, *point in points:
        distances = sorted(
            math.dist(point, other[2:]) for other in points if other[0] != owner
        )
        expected += [(owner, turn, *ranked) for ranked in enumerate(distances[:5], 1)]
    assert_rows_equal(
        tuples(actual_df, "owner", "turn", "neighbor_rank", "distance"), expected
    )


def test_k_means_uses_every_label_regardless_of_partitioning(spark):
    points_df = spark.range(300).selectExpr(
        "id", "double(greatest(id - 294, 0)) AS x", "2D AS flat"
    )
    points_df = standardize(points_df, ["x", "flat"])
    first, second = (
        tuples(k_means(points_df.repartition(n), ["x", "flat"], 6), "id", "cluster")
        for n in (1, 5)
    )
    assert first == second
    assert {cluster for _, cluster in first} == set(range(6))
