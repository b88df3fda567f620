"""End-to-end tests of each job against reference SQL, a brute-force version or error bounds.

Jobs run on the sample feeds, a very dirty league dataset with large-data settings, and empty feeds.
"""

import math
import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from chaincrew.catalog import get_jobs
from tests import brute_force
from tests.brute_force import group_by, ridge
from tests.builders import write_feeds
from tests.support import LARGE_DATA_CONF, JobRunner, assert_rows_equal, settings

FACTORS = ("offense", "defense", "location")
SCRIMMAGE_PLAY_FILTER = "kickoff_play <> 1 AND rush + pass = 1"
RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


@pytest.fixture(scope="module", params=["sample", "league", "empty"])
def runs(request, spark, samples, league_dir, tmp_path_factory):
    dataset_dirs = {"sample": samples / "sf0.01", "league": league_dir}
    feeds_dir = dataset_dirs.get(request.param) or write_feeds(
        tmp_path_factory.mktemp("empty")
    )
    selected_tests = " ".join(
        item.name for item in request.session.items if item.path == request.path
    )
    with settings(spark, LARGE_DATA_CONF if request.param == "league" else {}):
        pool = ThreadPoolExecutor(4)
        runner = JobRunner(spark, feeds_dir, pool)
        runner.start(*[name for name in get_jobs() if name in selected_tests])
        yield runner
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def seasons(runs):
    """Return one row per team for each scored game between distinct teams, grouped by season."""
    games = {row["game_id"]: row for row in runs.sql("SELECT * FROM games")}
    results = [
        {
            **row,
            "slate": (games[row["game_id"]]["season_type"] != "regular", row["week"]),
        }
        for row in runs.sql("team_perspectives")
        if row["result"] is not None and row["team"] != row["opp"]
    ]
    return group_by(results, lambda row: row["season"])


@pytest.fixture(scope="module")
def profiles(runs):
    """Return standardized offensive style features keyed by season and team."""
    raw_features = {
        (row["season"], row["team"]): [
            row["n_pass"] / row["n"],
            *[row[name] for name in ("sr", "epapp", "explosiveness")],
        ]
        for row in runs.sql("season_efficiency")
        if row["side"] == "offense" and row["n"] >= 50
        if None not in (row["team"], row["explosiveness"])
    }
    if not raw_features:
        return {}
    values = np.array(list(raw_features.values()))
    return dict(
        zip(
            raw_features,
            (values - values.mean(axis=0)) / values.std(axis=0),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", get_jobs())
def test_output_matches_expected_schema(runs, name):
    actual_schema = from_arrow_schema(
        runs.table(name).schema, prefer_timestamp_ntz=True
    )
    assert (
        actual_schema.simpleString()
        == StructType.fromDDL(RESULT_COLUMNS[name]).simpleString()
    )


def test_season_simulation_assigns_one_win_per_decided_game(runs):
    game_counts = runs.sql(
        """SELECT season, count(*) - count(*) FILTER (week <= 6 AND home_points = away_points) AS n
           FROM games WHERE season_type = 'regular' AND home_team <> away_team GROUP BY season"""
    )
    teams_by_season = group_by(runs.tuples("season_simulation"), lambda row: row[0])
    total_wins = {
        season: sum(row[4] for row in rows) for season, rows in teams_by_season.items()
    }
    assert total_wins == pytest.approx({row["season"]: row["n"] for row in game_counts})
    assert all(
        0 <= prob <= 1 for row in runs.tuples("season_simulation") for prob in row[5:]
    )


def test_grouped_ridge_matches_dense_fits(runs):
    expected = []
    for season, rows in group_by(
        runs.sql("one_hot_design"), lambda row: row["season"]
    ).items():
        intercept, effects = ridge(rows, FACTORS)
        expected.append(
            (season, "intercept", "intercept", len(rows), intercept, intercept)
        )
        for (factor, level), effect in effects.items():
            n = sum(row[factor] == level for row in rows)
            expected.append((season, factor, level, n, effect, intercept + effect))
    assert_rows_equal(runs.tuples("grouped_ridge"), expected, 1e-8)


def test_play_level_ridge_matches_dense_fits(runs):
    plays = runs.sql(
        f"""SELECT year, offense_play AS offense, defense_play AS defense, epa AS value FROM plays
            WHERE {SCRIMMAGE_PLAY_FILTER} AND isfinite(epa) AND offense || defense IS NOT NULL"""
    )
    sides, expected = FACTORS[:2], []
    for season, rows in group_by(plays, lambda row: row["year"]).items():
        intercept, effects = ridge(rows, sides)
        for team in {level for _, level in effects}:
            counts = [sum(row[side] == team for row in rows) for side in sides]
            ratings = [
                intercept + effects[s, team] if (s, team) in effects else None
                for s in sides
            ]
            expected.append((season, team, *counts, *ratings))
    assert_rows_equal(runs.tuples("play_level_ridge"), expected, 1e-8)


@pytest.mark.parametrize(
    ("name", "one_season"),
    [
        ("elo_replay", brute_force.elo),
        ("margin_ratings", brute_force.margin_ratings),
        ("win_graph_rank", brute_force.page_rank),
        ("win_chains", brute_force.win_chains),
    ],
)
def test_matches_brute_force_per_season(runs, seasons, name, one_season):
    expected = [
        (season, *row) for season, rows in seasons.items() for row in one_season(rows)
    ]
    assert_rows_equal(runs.tuples(name), expected)


def test_schedule_components_match_brute_force(runs, seasons):
    expected = []
    for season, results in seasons.items():
        regular_results = [row for row in results if not row["slate"][0]]
        for week in {row["week"] for row in regular_results}:
            edges = [
                (row["team"], row["opp"])
                for row in regular_results
                if row["week"] <= week
            ]
            expected += [(season, week, *row) for row in brute_force.components(edges)]
    assert_rows_equal(runs.tuples("schedule_components"), expected)


def test_approx_distinct_drives_stay_within_five_percent(runs):
    weekly_rows = runs.sql(
        """SELECT year, offense_play, week, count(*) AS n, list(DISTINCT drive_id) AS drives
           FROM plays WHERE offense_play IS NOT NULL AND drive_id IS NOT NULL
           GROUP BY ALL ORDER BY week"""
    )
    actual = {row[:3]: row[3:] for row in runs.tuples("approx_distinct_drives")}
    assert len(actual) == len(weekly_rows)
    for group_key, group_rows in group_by(
        weekly_rows, lambda row: (row["year"], row["offense_play"])
    ).items():
        seen_drives = set()
        for row in group_rows:
            seen_drives.update(row["drives"])
            n_rows, *estimates = actual[(*group_key, row["week"])]
            assert n_rows == row["n"]
            assert estimates == pytest.approx(
                [len(row["drives"]), len(seen_drives)], rel=0.05, abs=1
            )


def test_frequent_rushers_has_no_false_negatives(runs):
    players = runs.sql(
        """SELECT year, offense_play, split_part(play_text, ' runs for ', 1) AS rusher,
                  count(*) AS n, sum(count(*)) OVER (PARTITION BY year)::BIGINT AS total
           FROM plays WHERE rush = 1 AND offense_play IS NOT NULL AND play_text LIKE '% runs for %'
           GROUP BY 1, 2, 3"""
    )
    actual = {row[:3]: row[3:] for row in runs.tuples("frequent_rushers")}
    for *player, n, total in (row.values() for row in players):
        if reported := actual.pop(tuple(player), None):
            assert n >= 0.004 * total and abs(reported[0] - n) <= 0.001 * total
            assert reported[1] == total
        else:
            assert n < 0.005 * total
    assert not actual


def test_margin_model_scores_every_holdout_game(runs):
    rows = runs.tuples("margin_model")
    expected = runs.sql("""SELECT game_id, season, home_points - away_points,
                  coalesce((SELECT avg(home_points - away_points)
                            FROM games WHERE season < 2022), 0)
           FROM games WHERE season >= 2022""")
    assert_rows_equal(
        [row[:-1] for row in rows], [tuple(row.values()) for row in expected]
    )
    assert all(math.isfinite(row[-1]) for row in rows)


def test_win_probability_model_scores_every_holdout_play(runs):
    rows = runs.tuples("win_probability_model")
    expected = runs.sql("""WITH usable AS (
               SELECT DISTINCT game_id, play_seq, year,
                      ((offense_play = home_team) = (home_points > away_points))::INT AS won
               FROM plays JOIN games USING (game_id)
               WHERE period + score_diff IS NOT NULL AND home_points <> away_points
                 AND (offense_play = home_team) <> (offense_play = away_team))
           SELECT game_id, play_seq, won, (SELECT avg(won) FROM usable WHERE year < 2022)
           FROM usable WHERE year >= 2022""")
    assert_rows_equal(
        [row[:-1] for row in rows], [tuple(row.values()) for row in expected]
    )
    assert all(0 < row[-1] < 1 for row in rows)


def test_expected_points_model_scores_every_holdout_play(runs):
    rows = runs.tuples("expected_points_model")
    expected = runs.sql("""WITH usable AS (
               SELECT DISTINCT game_id, play_seq, down, distance, yards_to_goal, year,
                      CASE drive_result WHEN 'TD' THEN 7 WHEN 'FG' THEN 3 ELSE 0 END AS points
               FROM plays WHERE down BETWEEN 1 AND 4 AND drive_result IS NOT NULL
                 AND distance BETWEEN 1 AND 99 AND yards_to_goal BETWEEN 1 AND 99)
           SELECT * EXCLUDE (year), (SELECT avg(points) FROM usable WHERE year < 2022)
           FROM usable WHERE year >= 2022""")
    assert_rows_equal(
        [row[:-1] for row in rows], [tuple(row.values()) for row in expected]
    )
    assert all(0 <= row[-1] <= 7 for row in rows)


def test_field_goal_model_imputes_missing_values_and_is_monotonic(runs):
    attempts = runs.sql(
        "SELECT DISTINCT * FROM plays WHERE play_type LIKE '%Field Goal%'"
    )
    rows = {
        (row["game_id"], row["play_seq"]): row
        for row in runs.records("field_goal_model")
    }
    assert len(rows) == len(attempts)
    for play in attempts:
        row, source_prob = rows[play["game_id"], play["play_seq"]], play["fg_make_prob"]
        assert row["was_filled"] == (source_prob is None or math.isnan(source_prob))
        assert row["filled_prob"] == (
            row["model_prob"] if row["was_filled"] else source_prob
        )
        assert row["made"] == ("Good" in play["play_type"])
        assert row["is_training"] == (play["year"] < 2022)
        assert 0 < row["model_prob"] < 1
    rows_with_distance = [
        row for row in rows.values() if row["yards_to_goal"] is not None
    ]
    probs = [
        row["model_prob"]
        for row in sorted(rows_with_distance, key=lambda row: row["yards_to_goal"])
    ]
    assert probs == sorted(probs, reverse=True)
