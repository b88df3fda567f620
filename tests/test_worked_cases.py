"""Tests for reports using small inputs with hand-calculated expected results."""

import pytest

from chaincrew.catalog import get_jobs
from chaincrew.plans.playbook.rushers import find_frequent_rushers
from tests.builders import (
    after_kickoff,
    game,
    write_feeds,
    play,
    quote,
    make_revision,
    teams,
)
from tests.support import assert_rows_equal, tuples


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, columns, expected, **feeds):
        assert_rows_equal(
            tuples(
                get_jobs()[job_name](spark, write_feeds(tmp_path, **feeds)),
                *columns.split(),
            ),
            expected,
        )

    return assert_job_output


def make_schedule_fields(day):
    return {"start_date": f"2022-09-{day:02d}T03:00:00Z", "week": day}


def test_closing_line_is_latest_valid_quote_at_or_before_kickoff(check):
    quotes = [(1, -5, "-1"), (2, 0, "-2"), (3, 0, " -7 "), (4, 0, "PK"), (5, 1, "-9")]
    lines = [
        quote(n, "x", spread, quoted_at=after_kickoff(t), over_under="40")
        for n, t, spread in quotes
    ]
    expected = [(3, -7.0, 7, "Push", "Over")]
    columns = "line_seq spread result home_bet total_bet"
    check(
        "closing_lines",
        columns,
        expected,
        betting_lines=lines,
        games=[game(1, score=(24, 17))],
    )


def test_line_movement_computes_time_weighted_spread(check):
    quotes = enumerate([(0, "-3"), (10, "-3.0"), (30, "+1"), (40, "-1")])
    lines = [
        quote(n, "x", spread, quoted_at=after_kickoff(t)) for n, (t, spread) in quotes
    ]
    check(
        "line_movement",
        "",
        [(1, "x", 4, 2, -3.0, -1.0, -3.0, 1.0, 4.0, -2.0)],
        betting_lines=lines,
    )


def test_market_disagreement_uses_latest_spread_per_provider(check):
    quotes = enumerate([("b", "-3"), ("a", "-7"), ("a", "-3"), ("b", "-9")])
    lines = [
        quote(n, provider, spread, quoted_at=after_kickoff(n))
        for n, (provider, spread) in quotes
    ]
    expected = [(0, 1, -3.0, -3.0, "b"), (1, 2, -7.0, -3.0, "b")]
    expected += [(2, 2, -3.0, -3.0, "a"), (3, 2, -9.0, -3.0, "a")]
    columns = "line_seq n_providers low_spread high_spread best_home_provider"
    check("market_disagreement", columns, expected, betting_lines=lines)


def test_ungraded_game_is_not_counted_as_push(check):
    scores = {"home_score": 20, "away_score": 10}
    quotes = [(1, "-4", "25"), (2, "-10", "30"), (3, "PK", "99")]
    lines = [
        quote(n, spread=s, game_id=n, over_under=total, **scores)
        for n, s, total in quotes
    ]
    expected = [
        (2022, "A", 1, 0, 1, 1.0, 3.0, 1, 0),
        (2022, "B", 0, 1, 1, 0.0, -3.0, 1, 0),
    ]
    games = [game(n) for n in (1, 2, 3)]
    check(
        "spread_records",
        "",
        expected,
        betting_lines=lines,
        games=games,
        teams=teams("A"),
    )


def test_common_opponents_counts_only_earlier_weeks(check):
    prior_results = [
        ("A", "C", (10, 0)),
        ("C", "A", (4, 0)),
        ("B", "C", (0, 2)),
        ("A", "D", (9, 0)),
    ]
    games = [game(n, *row) for n, row in enumerate(prior_results)]
    games += [game(4, "B", "D", (1, 0), week=2), game(5, week=2)]
    expected = [(n, 0, None) for n in range(5)] + [(5, 1, 5.0)]
    check("common_opponents", "game_id n_common home_edge", expected, games=games)


def test_opponent_win_pct_excludes_head_to_head_games(check):
    results = [("A", "B", (1, 0)), ("B", "C", (1, 0)), ("C", "D", (1, 1))]
    expected = [
        ("A", 1.0, 1.0, 0.5),
        ("B", 0.5, 0.5, 0.5),
        ("C", 0.25, 0.0, 0.25),
        ("D", 0.5, 0.0, 0.0),
    ]
    games = [game(n, *row) for n, row in enumerate(results)]
    check(
        "strength_of_schedule",
        "team win_pct opp_win_pct opp_opp_win_pct",
        expected,
        games=games,
    )


def test_game_with_null_score_does_not_break_streak(check):
    scores = enumerate([(7, 0), (None, 0), (3, 0), (2, 2)], 1)
    games = [
        game(10 - day, score=score, **make_schedule_fields(day))
        for day, score in scores
    ]
    expected = [("A", 1, "W", 2, 9, 7, False), ("B", 1, "L", 2, 9, 7, False)]
    check(
        "win_streaks",
        "",
        expected + [(t, 2, "T", 1, 6, 6, True) for t in "AB"],
        games=games,
    )


def test_reverting_to_previous_values_creates_new_version(check):
    snapshots = [game(1, notes="only a note"), game(1, venue="Park"), game(1)]
    revisions = [make_revision(n, 10 * n, row) for n, row in enumerate(snapshots, 1)]
    expected = [
        (1, None, None, after_kickoff(20)),
        (2, "Park", after_kickoff(20), after_kickoff(30)),
        (3, None, after_kickoff(30), None),
    ]
    columns = "version venue valid_from valid_to"
    check(
        "schedule_versions",
        columns,
        expected,
        games=[game(1)],
        game_revisions=revisions * 2,
    )


def test_imputes_talent_as_mean_of_five_nearest_neighbors_by_elo(check):
    elo_by_team = {"B": 1490, "C": 1510, "D": 1480, "E": 1530, "F": 1540, "G": 1460}
    games = [
        game(n, "A", team, home_pregame_elo=1500 + 99 * n, away_pregame_elo=elo)
        for n, (team, elo) in enumerate(elo_by_team.items())
    ]
    talent_by_team = {team: 10.0**n for n, team in enumerate(elo_by_team)}
    talent_rows = [
        {"year": 2022, "school": team, "talent": value}
        for team, value in talent_by_team.items()
    ]
    expected = [
        ("A", 2222.2, True),
        *[(team, value, False) for team, value in talent_by_team.items()],
    ]
    check(
        "impute_talent",
        "team talent was_imputed",
        expected,
        games=games,
        team_talent=talent_rows,
    )


def test_opening_script_uses_first_fifteen_distinct_scrimmage_plays(check):
    plays = [play(n, "pass" if n > 12 else "rush", epa=float(n)) for n in range(1, 18)]
    expected = [
        (2022, "A", "opening", 1, 15, 0.2, 8.0),
        (2022, "A", "rest", 1, 2, 1.0, 16.5),
    ]
    check("opening_script", "", expected, plays=[play(0, "punt"), *plays, *plays[:3]])


def test_feed_coverage_counts_gaps_duplicates_and_conflicts(check):
    late_play = play(4, played_at=after_kickoff(-31))
    lines = [
        quote(1, home_score=8),
        quote(2, home_score=7),
        quote(3, game_id=9, home_score=1),
    ]
    expected = [(1, True, 2022, 3, 2, 2, 1, 2, 1), (9, False, None, 0, 0, 0, 0, 1, 0)]
    feeds = {
        "plays": [play(1, played_at=after_kickoff(-30)), late_play, late_play],
        "games": [game(1, score=(7, 0))],
    }
    check("feed_coverage", "", expected, betting_lines=lines, **feeds)


def test_rating_history_audit_reports_each_status(check):
    history_entries = [
        (1, "A", "7-3"),
        (1, "B", "7-3"),
        (2, "A", "1-0"),
        (2, "A", "1-0"),
        (3, "C", "0-2"),
    ]
    history = [
        {"game_id": n, "season": 2022, "team": t, "final_score": s}
        for n, t, s in history_entries
    ]
    games = [
        game(1, score=(7, 3)),
        game(2, "A", "C", (1, 0)),
        game(3, "B", "C", (2, 0)),
    ]
    expected = [(1, "A", "ok"), (1, "B", "score_differs"), (2, "A", "repeated")]
    expected += [(3, "B", "missing"), (3, "C", "unexpected")]
    feeds = {"rating_history": history, "games": games, "teams": teams("A", "B")}
    check("rating_history_audit", "game_id team status", expected, **feeds)


def test_lag_of_exactly_one_hour_is_not_late(check):
    plays = [
        play(1, played_at=after_kickoff(-30)),
        play(2, played_at=after_kickoff(-30, seconds=-1.5)),
        play(3, game_id=2),
    ]
    expected = [
        (after_kickoff(0), 4, 2, 1, 1, 3601),
        (after_kickoff(60), 1, 1, 1, 0, None),
    ]
    check(
        "stream_feed_lag",
        "",
        expected,
        plays=[*plays, plays[0], play(4, loaded_at=after_kickoff(60))],
    )


def test_each_play_belongs_to_three_sliding_windows(check):
    plays = [
        play(1, played_at=after_kickoff(9), yards_gained=1),
        play(2, played_at=after_kickoff(10), yards_gained=10),
    ]
    expected = [
        (after_kickoff(-20), 1, 1),
        (after_kickoff(-10), 2, 11),
        (after_kickoff(0), 2, 11),
        (after_kickoff(10), 1, 10),
    ]
    check(
        "stream_offense_windows",
        "window_start n_plays yards",
        expected,
        plays=plays * 2,
    )


@pytest.mark.parametrize("fan_in", [1, 2, 1000])
def test_sketch_stays_within_error_bounds_when_over_capacity(spark, fan_in):
    rusher_expr = """CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 20 = 1 THEN 'star'
                   WHEN id % 260 = 2 THEN 'too few' ELSE string(id) END"""
    plays_df = spark.range(0, 200_000, numPartitions=3).selectExpr(
        "id AS game_id",
        "id AS play_seq",
        "2022 AS season",
        "1 AS rush",
        "'A' AS offense_play",
        f"{rusher_expr} || ' runs for 1' AS play_text",
    )
    actual = dict(
        tuples(find_frequent_rushers(plays_df, fan_in=fan_in), "rusher", "est_carries")
    )
    assert actual == pytest.approx({"just enough": 1000, "star": 10_000}, abs=200)
