"""Win-loss records: conference standings and streaks."""

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.clock import parse_utc_kickoff
from chaincrew.functions.expressions import named
from chaincrew.operators.ordered import Ordering, rank_rows
from chaincrew.plans.schedule.games import build_countable_results
from chaincrew.sources.feeds import read_feed
from chaincrew.sources.workspace import materialize


def compute_conference_standings(games: DataFrame) -> DataFrame:
    """Rank teams by conference win percentage, then head-to-head, then point differential."""
    conference_keys = ["season", "conference"]
    conference_games = games.filter(
        "season_type = 'regular' AND conference_game AND home_conference = away_conference"
    )
    results = build_countable_results(conference_games).withColumnRenamed(
        "home_conference", "conference"
    )
    records = results.groupBy(*conference_keys, "team").agg(
        *named(
            wins="count_if(result > 0)",
            losses="count_if(result < 0)",
            ties="count_if(result = 0)",
            point_diff="sum(result)",
            win_pct="avg(outcome)",
        )
    )
    records = materialize(records, "records")
    opp_records = records.selectExpr(*conference_keys, "team AS opp", "win_pct")
    # Group net wins by opponent win_pct; joining on the team's own win_pct selects tied opponents.
    net_wins = (
        results.join(opp_records, [*conference_keys, "opp"])
        .groupBy(*conference_keys, "team", "win_pct")
        .agg(*named(head_to_head="bigint(sum(sign(result)))"))
    )
    standings = records.join(
        net_wins, [*conference_keys, "team", "win_pct"], "left"
    ).fillna({"head_to_head": 0})
    sort_keys = {
        f"minus_{name}": f"-{name}"
        for name in ("win_pct", "head_to_head", "point_diff")
    }
    ranked = rank_rows(
        standings.select("*", *named(**sort_keys)),
        conference_keys,
        list(sort_keys),
        "place",
    )
    return ranked.selectExpr(*records.columns, "head_to_head", "int(place) AS place")


def compute_streaks(games: DataFrame) -> DataFrame:
    """Compute each team's streaks of identical outcomes, in kickoff order across seasons."""
    dated_games = games.withColumn("kickoff", parse_utc_kickoff()).filter(
        "kickoff IS NOT NULL"
    )
    outcome_expr = (
        "CASE WHEN result > 0 THEN 'W' WHEN result < 0 THEN 'L' ELSE 'T' END AS outcome"
    )
    ordering = Ordering(["team"], ["kickoff", "game_id"])
    results = ordering.split(
        build_countable_results(dated_games).selectExpr(
            "team", "kickoff", "game_id", outcome_expr
        )
    )
    with_next_outcome = ordering.following(results, next_outcome="outcome")
    with_streak_index = ordering.totals_before(
        with_next_outcome, runs_ended="int(next_outcome <> outcome)"
    )
    return with_streak_index.groupBy(
        "team", *named(streak_no="int(runs_ended + 1)"), "outcome"
    ).agg(
        *named(
            n_games="count(*)",
            first_game_id="min(struct(kickoff, game_id)).game_id",
            last_game_id="max(struct(kickoff, game_id)).game_id",
            is_current="bool_or(next_outcome IS NULL)",
        )
    )


@job
def conference_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each season's conference standings, breaking ties by head-to-head results."""
    return compute_conference_standings(read_feed(spark, data_dir, "games"))


@job
def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every team's win, loss and tie streaks across seasons."""
    return compute_streaks(read_feed(spark, data_dir, "games"))
