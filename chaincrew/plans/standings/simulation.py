"""Rest-of-season projections: expected wins, bowl eligibility and conference title probability.

A team's win distribution is computed exactly. Titles depend jointly on all games in a conference,
so they are estimated by Monte Carlo simulation. Each random draw is a hash of the game ID and trial
number, so results do not depend on how games and trials are partitioned across tasks.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, product
from pyspark.sql.types import StructType

from chaincrew.catalog import job
from chaincrew.functions.expressions import unrolled_array_sql, named, explode_rows
from chaincrew.operators.block_solver import lists_of
from chaincrew.operators.joins import skew_safe_join
from chaincrew.operators.sizing import apply_by_group_cost
from chaincrew.plans.standings.ratings import (
    ELO_SCALE,
    INITIAL_ELO,
    compute_elo_history,
)
from chaincrew.sources.feeds import read_feed
from chaincrew.sources.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAST_KNOWN_WEEK = 6
# Minimum number of wins for bowl eligibility.
BOWL_ELIGIBILITY_WINS = 6
# Enough trials that an estimate is off by more than 0.03 only about once in ten billion.
TRIALS = 12_000

_CONFERENCE_KEYS = ["season", "conference"]
_CONFERENCE_GAME_FILTER = "conference_game AND home_conference = away_conference"
# Trials are distributed and shuffled in batches of this size; `series` refers to batch indices.
_TRIALS_PER_BATCH = 60
_MAX_DRAWS_PER_CHUNK = 1 << 17


def game_chances(games: DataFrame, last_week: int) -> DataFrame:
    """Return regular-season games with ``is_open`` and the expected outcome ``home_share``.

    ``home_share`` is 1, 0.5 or 0 if the result is known by ``last_week``. Otherwise the game is
    open and it is the home team's win probability from the Elo ratings as of that week.
    ``conference`` is null unless the game counts toward conference standings.
    """
    regular_games = games.filter("season_type = 'regular' AND home_team <> away_team")
    elo_history = compute_elo_history(regular_games.filter(f"week <= {last_week:d}"))
    ratings = elo_history.groupBy("season", "team").agg(
        *named(rating="max_by(rating_after, week)")
    )
    ratings = materialize(ratings, "midseason-ratings")
    for side in ("home", "away"):
        side_ratings = ratings.toDF("season", f"{side}_team", f"{side}_rating")
        regular_games = regular_games.join(
            side_ratings, ["season", f"{side}_team"], "left"
        )
    rating_diff_expr = (
        f"coalesce(away_rating, {INITIAL_ELO}) - coalesce(home_rating, {INITIAL_ELO})"
    )
    outcome_expr = f"if(week <= {last_week:d}, (sign(bigint(home_points) - away_points) + 1) / 2, NULL)"
    return regular_games.select(
        "game_id",
        "season",
        "home_team",
        "away_team",
        *named(
            conference=f"if({_CONFERENCE_GAME_FILTER}, home_conference, NULL)",
            is_open=f"{outcome_expr} IS NULL",
            home_share=f"coalesce({outcome_expr}, 1 / (1 + pow(10, ({rating_diff_expr}) / {ELO_SCALE})))",
        ),
    )


def project_season_wins(game_probs: DataFrame) -> DataFrame:
    """Compute each team's current wins, remaining games, expected wins and exact P(wins >= 6).

    The probability of exactly k more wins is the probability of none times the k-th elementary
    symmetric polynomial of the games' odds. Newton's identities derive it from power sums of the
    odds, which Spark can aggregate over any number of games.
    """
    powers = range(1, BOWL_ELIGIBILITY_WINS)
    teams = (
        _explode_game_sides(game_probs)
        .groupBy("season", "team")
        .agg(
            *named(
                wins_so_far="count_if(NOT is_open AND share = 1)",
                n_remaining="count_if(is_open)",
                more_wins="sum(if(is_open, share, 0))",
                exactly_0="exp(sum(if(is_open, log1p(-share), 0)))",
                **{
                    f"odds_{k}": f"sum(if(is_open, pow(share / (1 - share), {k}), 0))"
                    for k in powers
                },
            )
        )
    )
    for k in powers:
        terms = [
            f"{(-1) ** (i - 1)} * exactly_{k - i} * odds_{i}" for i in range(1, k + 1)
        ]
        teams = teams.selectExpr("*", f"({' + '.join(terms)}) / {k} AS exactly_{k}")
    ineligible_terms = [
        f"if(wins_so_far + {k} < {BOWL_ELIGIBILITY_WINS}, exactly_{k}, 0)"
        for k in range(BOWL_ELIGIBILITY_WINS)
    ]
    eligible_prob_expr = f"greatest(1 - ({' + '.join(ineligible_terms)}), 0)"
    return teams.select(
        "season",
        "team",
        "wins_so_far",
        "n_remaining",
        *named(
            expected_wins="wins_so_far + more_wins",
            six_win_chance=f"if(wins_so_far + n_remaining < {BOWL_ELIGIBILITY_WINS}, 0, {eligible_prob_expr})",
        ),
    )


def simulate_title_chances(game_probs: DataFrame, trials: int = TRIALS) -> DataFrame:
    """Estimate each team's probability of having or tying its conference's best win percentage.

    The estimate is returned as ``title_chance``. Conferences that are too expensive to simulate
    in one task have their trials split across several.
    """
    n_trial_batches = math.ceil(trials / _TRIALS_PER_BATCH)
    sides = _explode_game_sides(game_probs.filter("conference IS NOT NULL"))
    title_counts = apply_by_group_cost(
        sides.select(
            *_CONFERENCE_KEYS, "team", "game_id", "is_open", "home_share", "at_home"
        ),
        _CONFERENCE_KEYS,
        n_trial_batches,
        _simulate_in_task,
        lambda large_groups: _simulate_distributed(large_groups, n_trial_batches),
        StructType.fromDDL("season int, conference string, team string, titles bigint"),
    )
    conference_probs = title_counts.groupBy(*_CONFERENCE_KEYS, "team").agg(
        *named(chance=f"sum(titles) / {n_trial_batches * _TRIALS_PER_BATCH}")
    )
    # Conferences share no games, so a team listed in several has independent title probabilities.
    any_title_prob = 1 - product(1 - col("chance"))
    return conference_probs.groupBy("season", "team").agg(
        any_title_prob.alias("title_chance")
    )


def _explode_game_sides(games: DataFrame) -> DataFrame:
    home = {"team": "home_team", "at_home": "true", "share": "home_share"}
    away = {"team": "away_team", "at_home": "false", "share": "1 - home_share"}
    return games.select("*", explode_rows(home, away))


class _RecordSimulator:
    """Simulates outcomes for team-game rows and aggregates them by season, conference and team."""

    def __init__(self, sides: pa.Table) -> None:
        group_keys = [*_CONFERENCE_KEYS, "team"]
        sort_keys = [(name, "ascending") for name in group_keys]
        sides = sides.sort_by(sort_keys)
        teams = sides.group_by(group_keys, use_threads=False).aggregate(
            [([], "count_all")]
        )
        teams = teams.sort_by(sort_keys)
        self.teams = teams.select(group_keys)
        self.n_games = teams["count_all"].to_numpy()
        self._seeds = _mix_splitmix64(sides["game_id"].to_numpy().view(np.uint64))[
            :, None
        ]
        self._is_open, self._home_share, self._at_home = (
            sides[name].to_numpy()[:, None]
            for name in ("is_open", "home_share", "at_home")
        )

    def earned(self, series: range) -> np.ndarray:
        """Return wins per team and trial for the trial batches in ``series``; a tie counts 0.5."""
        trials = np.arange(
            series.start * _TRIALS_PER_BATCH,
            series.stop * _TRIALS_PER_BATCH,
            dtype=np.uint64,
        )
        draws = _mix_splitmix64(
            self._seeds + trials * np.uint64(0x9E3779B97F4A7C15)
        ) >> np.uint64(11)
        home_outcomes = np.where(
            self._is_open, draws < self._home_share * 2.0**53, self._home_share
        )
        team_outcomes = np.where(self._at_home, home_outcomes, 1 - home_outcomes)
        return np.add.reduceat(team_outcomes, self.n_games.cumsum() - self.n_games)


def _mix_splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output mixing function of the SplitMix64 generator."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _simulate_in_task(sides: pa.Table, series: range) -> Iterator[pa.Table]:
    simulator, titles = _RecordSimulator(sides), 0
    chunk_size = max(1, _MAX_DRAWS_PER_CHUNK // (len(sides) * _TRIALS_PER_BATCH))
    for offset in range(0, len(series), chunk_size):
        win_pct = (
            simulator.earned(series[offset : offset + chunk_size])
            / simulator.n_games[:, None]
        )
        titles += (win_pct == win_pct.max(axis=0)).sum(axis=1)
    yield simulator.teams.append_column("titles", [titles])


def _simulate_distributed(sides: DataFrame, n_trial_batches: int) -> DataFrame:
    """Count titles by simulating range partitions of the team-game rows in parallel.

    Tasks pre-aggregate their outcomes, so they shuffle only one row per team and trial batch.
    """

    def simulate_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            simulator = _RecordSimulator(pa.Table.from_batches([record_batch]))
            teams = simulator.teams.append_column("n_games", [simulator.n_games])
            for trial_batch in range(n_trial_batches):
                wins = lists_of(simulator.earned(range(trial_batch, trial_batch + 1)))
                batch_teams = teams.append_column(
                    "series", pa.repeat(trial_batch, len(teams))
                )
                yield from batch_teams.append_column("earned", wins).to_batches()

    n_partitions = int(sides.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [*_CONFERENCE_KEYS, "team", "game_id"]
    partitioned = sides.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    base_schema = (
        "season int, conference string, team string, n_games long, series long"
    )
    partial_sums = partitioned.mapInArrow(
        simulate_partition, f"{base_schema}, earned array<double>"
    )
    records = partial_sums.groupBy(*_CONFERENCE_KEYS, "series", "team").agg(
        *named(
            win_pct=unrolled_array_sql(
                "sum(earned[{i}]) / sum(n_games)", _TRIALS_PER_BATCH
            )
        )
    )
    records = materialize(records, "simulated-records")
    best_records = records.groupBy(*_CONFERENCE_KEYS, "series").agg(
        *named(best=unrolled_array_sql("max(win_pct[{i}])", _TRIALS_PER_BATCH))
    )
    title_count_expr = " + ".join(
        f"int(win_pct[{i}] = best[{i}])" for i in range(_TRIALS_PER_BATCH)
    )
    by_team = skew_safe_join(
        records, best_records, [*_CONFERENCE_KEYS, "series"]
    ).groupBy(*_CONFERENCE_KEYS, "team")
    return by_team.agg(*named(titles=f"sum({title_count_expr})"))


@job
def season_simulation(
    spark: SparkSession, data_dir: str, last_week: int = LAST_KNOWN_WEEK
) -> DataFrame:
    """Project each team's expected wins and its six-win and title probabilities from midseason."""
    game_probs = game_chances(read_feed(spark, data_dir, "games"), last_week)
    game_probs = materialize(game_probs, "game-chances")
    projections = project_season_wins(game_probs).join(
        simulate_title_chances(game_probs), ["season", "team"], "left"
    )
    return projections.fillna({"title_chance": 0})
