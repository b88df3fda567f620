"""Tests for the business rules of the five data products, using hand-calculated results."""

import pytest
from chaincrew.plans.efficiency.metrics import (
    METRICS,
    compute_game_metrics,
    aggregate_plays,
    compute_season_metrics,
)
from chaincrew.plans.efficiency.preseason import preseason_stats
from tests.builders import game, write_feeds, play, make_plays_df, teams
from tests.support import assert_rows_equal, records, tuples


def _make_drive(drive_id, start, end, **columns):
    yard_lines = {"drive_start_yards_to_goal": start, "drive_end_yards_to_goal": end}
    return {"drive_id": drive_id, **yard_lines, **columns}


_SCORE = _make_drive(1, 75, 0)
_STALL = _make_drive(2, 60, 62, period=2, score_diff=7)
SINGLE_OFFENSE_PLAYS = [
    play(1, yards_gained=5, epa=0.25, **_SCORE),
    play(2, "pass", down=2, distance=5, yards_gained=70, epa=4.0, **_SCORE)
    | {"td_play": 1, "firstd_by_yards": 1},
    play(3, yards_gained=-2, epa=-0.5, **_STALL),
    play(4, "pass", down=2, distance=12, epa=-0.75, play_text="broken up", **_STALL),
    play(
        5,
        "pass",
        down=3,
        distance=12,
        epa=-2.0,
        play_type="Interception",
        turnover=1,
        **_STALL
    ),
    play(6, yards_gained=8, epa=0.5, **_make_drive(3, 50, 42, period=4, score_diff=23)),
    play(7, "punt", epa=-1.0, sharp_rerun=90.0),
    play(8, "field goal good", fg_make_prob=0.75),
    play(9, "field goal missed", fg_make_prob=None),
]


def test_game_metrics_for_single_offense(spark):
    (row,) = records(
        compute_game_metrics(
            aggregate_plays(make_plays_df(spark, SINGLE_OFFENSE_PLAYS))
        )
    )
    expected = {
        "n": 5,
        "epa_tot": 1,
        "epapp": 0.2,
        "sr": 0.2,
        "explosiveness": 4,
        "ypp": 14.6,
    }
    expected |= {"db_havoc": 2 / 3, "f7_havoc": 0.5, "havoc": 0.6, "avg_distance": 9.8}
    expected |= {"n_drive": 2, "td_rate": 0.5, "to_rate": 0.5, "garbage_rate": 1 / 6}
    expected |= {"available_yards": 135, "drive_yards": 73, "exp_epa_tot": 2.125}
    assert {name: row[name] for name in expected} == pytest.approx(expected)
    assert len(METRICS) == 37


def test_null_play_text_propagates_only_to_dependent_havoc_metrics(spark):
    plays_df = make_plays_df(
        spark, [*SINGLE_OFFENSE_PLAYS, play(10, play_text=None, epa=float("nan"))]
    )
    columns = ("db_havoc", "havoc", "f7_havoc", "epapp", "epapp_rush")
    actual = tuples(compute_game_metrics(aggregate_plays(plays_df)), *columns)
    assert_rows_equal(actual, [(None, None, 1 / 3, 1 / 6, -0.125)])


def test_season_metrics_aggregate_across_games_and_merge_null_drive_ids(spark):
    plays = [
        play(1, game_id=2, epa=4.0, **_make_drive(None, 50, 40)),
        *[play(seq, **_make_drive(None, 70 + seq, 60)) for seq in (7, 8, 9)],
        play(1, game_id=0, score_diff=50, **_make_drive(None, 99, 0)),
    ]
    metrics_df = compute_season_metrics(
        aggregate_plays(make_plays_df(spark, plays)), ["offense"]
    )
    columns = ("epapp", "n_drive", "available_yards", "drive_yards", "garbage_rate")
    assert tuples(metrics_df, *columns) == [(1.0, 1, 77, 17, 0.2)]


def test_priors_use_only_the_immediately_preceding_season(spark, tmp_path):
    feeds_dir = write_feeds(
        tmp_path,
        games=[game(season, season=season) for season in (2014, 2016, 2017)],
        plays=[
            play(1, game_id=year, year=year, epa=year - 2000.0)
            for year in (2013, 2014, 2016)
        ],
        teams=teams("A"),
    )
    priors_df = preseason_stats(spark, feeds_dir).filter("team = 'A'")
    actual = tuples(priors_df, "season", "last_season_epapp_offense")
    assert actual == [(2014, None), (2016, None), (2017, 16.0)]
