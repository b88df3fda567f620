"""Strength of schedule and common-opponent comparisons."""

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.expressions import named
from chaincrew.operators.joins import skew_safe_join
from chaincrew.plans.schedule.games import WEEK_ORDINAL, build_countable_results
from chaincrew.sources.feeds import read_feed
from chaincrew.sources.workspace import materialize


def compute_strength_of_schedule(games: DataFrame) -> DataFrame:
    """Compute the win percentage of each team, its opponents and its opponents' opponents.

    An opponent's win percentage excludes its games against the team being rated.
    """
    matchups = build_countable_results(games).groupBy("season", "team", "opp")
    matchups = materialize(
        matchups.agg(*named(met="count(*)", won="sum(outcome)")), "series"
    )
    opp_records = matchups.groupBy("season", *named(opp="team")).agg(
        *named(opp_games="sum(met)", opp_won="sum(won)")
    )
    opp_win_pct_expr = "try_divide(opp_won - (met - won), opp_games - met)"
    teams = (
        skew_safe_join(matchups, opp_records, ["season", "opp"])
        .groupBy("season", "team")
        .agg(
            *named(
                n_games="sum(met)",
                win_pct="sum(won) / sum(met)",
                opp_win_pct=_build_weighted_mean_expr(opp_win_pct_expr),
            )
        )
    )
    teams = materialize(teams, "strengths")
    second_degree = (
        matchups.join(
            teams.selectExpr("season", "team AS opp", "opp_win_pct"), ["season", "opp"]
        )
        .groupBy("season", "team")
        .agg(*named(opp_opp_win_pct=_build_weighted_mean_expr("opp_win_pct")))
    )
    return teams.join(second_degree, ["season", "team"])


def _build_weighted_mean_expr(value_expr: str) -> str:
    return f"sum(met * {value_expr}) / sum(if({value_expr} IS NULL, NULL, met))"


def compare_common_opponents(games: DataFrame) -> DataFrame:
    """For each game, compare both teams' margins against common opponents from earlier weeks.

    This is triangle enumeration on the schedule graph. Each game expands the opponents of the
    lower-degree team (``walker``) and looks them up for the other team, which avoids fanning out
    on high-degree teams.
    """
    indexed_games = games.filter("home_team <> away_team").selectExpr(
        "*", f"{WEEK_ORDINAL} AS slate"
    )
    head_to_head = materialize(_build_head_to_head_history(indexed_games), "series")
    oriented_games = materialize(
        _orient_by_degree(indexed_games, head_to_head), "fixtures"
    )
    matchup_keys = ["season", "slate", "walker", "other"]

    triangles = oriented_games.select(*matchup_keys).distinct()
    for role, join_keys in (("walker", ["season"]), ("other", ["season", "opp"])):
        joined = triangles.join(
            head_to_head.withColumnRenamed("team", role), [*join_keys, role]
        )
        latest_prior_expr = (
            "array_max(filter(history, meeting -> meeting.slate < slate))"
        )
        triangles = joined.filter("history[0].slate < slate").selectExpr(
            "* EXCEPT (history)", f"{latest_prior_expr}.mean_margin AS {role}_margin"
        )
    margin_diffs = triangles.groupBy(*matchup_keys).agg(
        *named(n_common="count(*)", edge="avg(walker_margin - other_margin)")
    )
    return skew_safe_join(oriented_games, margin_diffs, matchup_keys, "left").select(
        "game_id",
        "season",
        *named(
            n_common="coalesce(n_common, 0)", home_edge="if(home_walks, edge, 0 - edge)"
        ),
    )


def _build_head_to_head_history(games: DataFrame) -> DataFrame:
    """Return one row per season, team and opponent, with the running mean margin by week played."""
    weekly_matchups = build_countable_results(games).groupBy(
        "season", "team", "opp", "slate"
    )
    running_window = "OVER (PARTITION BY season, team, opp ORDER BY slate)"
    running_means = weekly_matchups.agg(
        *named(margin="sum(result)", n="count(*)")
    ).selectExpr(
        "*", f"sum(margin) {running_window} / sum(n) {running_window} AS mean_margin"
    )
    return running_means.groupBy("season", "team", "opp").agg(
        *named(history="sort_array(collect_list(struct(slate, mean_margin)))")
    )


def _orient_by_degree(games: DataFrame, head_to_head: DataFrame) -> DataFrame:
    degrees = head_to_head.groupBy("season", "team").count()
    for side in ("home", "away"):
        side_degrees = degrees.toDF("season", f"{side}_team", f"{side}_degree")
        games = skew_safe_join(games, side_degrees, ["season", f"{side}_team"], "left")
    expand_home_expr = "coalesce(home_degree, 0) <= coalesce(away_degree, 0)"
    return games.select(
        "game_id",
        "season",
        "slate",
        *named(
            home_walks=expand_home_expr,
            walker=f"if({expand_home_expr}, home_team, away_team)",
            other=f"if({expand_home_expr}, away_team, home_team)",
        ),
    )


@job
def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's season schedule by its opponents' and their opponents' records."""
    return compute_strength_of_schedule(read_feed(spark, data_dir, "games"))


@job
def common_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the teams in each game by their earlier results against common opponents."""
    return compare_common_opponents(read_feed(spark, data_dir, "games"))
