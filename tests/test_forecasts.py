"""Tests for the season simulation (against full enumeration) and walk-forward betting models."""

import itertools
import math
from collections import Counter

import pytest

from chaincrew.operators.sizing import TASK_LIMIT_SETTING
from chaincrew.plans.betting.walk_forward import predict_walk_forward, walk_forward_bets
from chaincrew.plans.standings.simulation import season_simulation
from tests.builders import game, write_feeds
from tests.support import records, settings, tuples

EAST_CONFERENCE_GAME = {
    "conference_game": True,
    "home_conference": "East",
    "away_conference": "East",
}


@pytest.mark.parametrize("task_limit", ["1000", "0"])
def test_season_probabilities_match_full_enumeration(spark, tmp_path, task_limit):
    completed = ["AB"] * 3 + ["AD", "CD"]
    remaining = ["AB", "BA", "BC", "CB", "CA", "AC", "BC", "BA"]
    games = [
        game(n, *pair, (1, 0), **EAST_CONFERENCE_GAME)
        for n, pair in enumerate(completed)
    ]
    games += [
        game(n, *pair, (9, 0), week=3, **EAST_CONFERENCE_GAME)
        for n, pair in enumerate(remaining, 10)
    ]
    games += [game(n, "E", "F", (1, 0)) for n in range(20, 26)]
    games += [
        game(30, "A", "A", (1, 0)),
        game(31, "A", "G", (1, 0), season_type="postseason"),
    ]
    with settings(spark, {TASK_LIMIT_SETTING: task_limit}):
        forecast = records(
            season_simulation(spark, write_feeds(tmp_path, games=games), last_week=2)
        )
    actual = {row["team"]: tuple(row.values())[4:] for row in forecast}
    assert [actual.pop(team) for team in "DEF"] == [(0, 0, 0), (6, 1, 0), (0, 0, 0)]

    rating = {"A": 1516, "B": 1484, "C": 1516}
    n_games = Counter("".join(completed + remaining))
    expected_wins = Counter()
    six_win_probs = Counter()
    title_probs = Counter()
    for results in itertools.product(*[(pair, pair[::-1]) for pair in remaining]):
        prob = math.prod(
            1 / (1 + 10 ** ((rating[b] - rating[a]) / 400)) for a, b in results
        )
        wins = Counter(winner for winner, _ in [*completed, *results])
        for team in wins:
            expected_wins[team] += prob * wins[team]
            six_win_probs[team] += prob * (wins[team] >= 6)
            title_probs[team] += prob * (
                wins[team] / n_games[team] == max(wins[t] / n_games[t] for t in wins)
            )
    assert actual.keys() == rating.keys()
    for team, (*exact_metrics, title_prob) in actual.items():
        assert exact_metrics == pytest.approx(
            [expected_wins[team], six_win_probs[team]]
        )
        assert title_prob == pytest.approx(title_probs[team], abs=0.02)


def test_walk_forward_model_beats_baseline_rmse(spark, samples):
    bets = walk_forward_bets(spark, str(samples / "sf0.1")).filter("n_train > 300")
    rmse_exprs = [
        f"sqrt(avg(pow(result - {name}_margin, 2)))"
        for name in ("predicted", "baseline")
    ]
    n_games, model_rmse, baseline_rmse = bets.selectExpr(
        "count(result)", *rmse_exprs
    ).first()
    assert n_games >= 1000 and model_rmse <= 0.93 * baseline_rmse


def test_results_do_not_leak_into_same_or_earlier_week_predictions(spark):
    metrics = (
        "rest",
        "rating_week",
        "offense_epa",
        "defense_epa",
        "talent",
        "total_usage",
    )
    feature_cols = [f"{side}_{name}" for side in ("home", "away") for name in metrics]
    games = spark.range(400).selectExpr(
        "id",
        "2022 AS season",
        "id div 100 AS slate",
        *[f"double(pmod(hash(id, '{name}'), 9)) AS {name}" for name in feature_cols],
    )

    def predict(result_expr):
        predictions = predict_walk_forward(
            games.selectExpr("*", f"{result_expr} AS result")
        )
        return [
            margin
            for _, margin in sorted(tuples(predictions, "id", "predicted_margin"))
        ]

    original = predict("home_talent")
    perturbed = predict("if(slate < 2, home_talent, 50)")
    assert original[:300] == perturbed[:300] and original[300:] != perturbed[300:]
    assert set(original[:100]) == {0}
