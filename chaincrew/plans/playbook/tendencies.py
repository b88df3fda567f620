"""Offensive play-calling tendencies and efficiency by situation."""

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.expressions import named
from chaincrew.functions.plays import fourth_down_decision, is_scrimmage
from chaincrew.operators.joins import skew_safe_join
from chaincrew.operators.ordered import Ordering
from chaincrew.sources.feeds import (
    deduplicate_plays,
    games_within_task_limit,
    load_plays,
)
from chaincrew.sources.workspace import materialize

SCRIPTED_PLAYS = 15


def summarize_script_phases(
    plays: DataFrame, n_scripted: int = SCRIPTED_PLAYS
) -> DataFrame:
    """Summarize each offense's season, split into each game's opening plays and the rest."""
    join_keys = ["game_id", "offense"]
    calls = deduplicate_plays(
        plays.filter(is_scrimmage()).filter("offense_play IS NOT NULL"),
        *named(offense="offense_play"),
        "season",
        "pass",
        "epa",
    )
    # Spark applies the row-number limit per partition before the shuffle, so no full game is sorted.
    row_number = "row_number() OVER (PARTITION BY game_id, offense ORDER BY play_seq)"
    last_scripted = calls.selectExpr(
        *join_keys, "play_seq AS script_end", f"{row_number} AS place"
    )
    last_scripted = last_scripted.filter(f"place = {n_scripted}")
    phase = named(phase="if(play_seq > script_end, 'rest', 'opening')")
    return (
        skew_safe_join(calls, last_scripted, join_keys, "left")
        .groupBy("season", "offense", *phase)
        .agg(
            *named(
                n_games="count(DISTINCT game_id)",
                n_plays="count(*)",
                pass_rate="avg(int(pass = 1))",
                epapp="avg(epa)",
            )
        )
    )


def build_situation_cube(plays: DataFrame) -> DataFrame:
    """Build a cube over season, offense, down and distance band.

    ``rolled_up`` is the grouping ID bitmask: 8, 4, 2 and 1 mark those dimensions as aggregated
    away. Plays are pre-aggregated to the finest grain, so they are not replicated for each of the
    16 grouping sets.
    """
    band = """CASE WHEN distance <= 3 THEN 'short' WHEN distance <= 7 THEN 'medium'
                   WHEN distance > 7 THEN 'long' END"""
    pre_aggregated = (
        plays.filter(is_scrimmage())
        .groupBy(
            *named(season="season", offense="offense_play", down="down", band=band)
        )
        .agg(
            *named(
                plays="count(*)",
                passes="count_if(pass = 1)",
                yards="sum(yards_gained)",
                n_yards="count(yards_gained)",
                total_epa="sum(epa)",
                n_epa="count(epa)",
            )
        )
    )
    cube = pre_aggregated.cube("season", "offense", "down", "band").agg(
        *named(
            rolled_up="int(grouping_id())",
            n_plays="sum(plays)",
            pass_rate="sum(passes) / sum(plays)",
            ypp="try_divide(sum(yards), sum(n_yards))",
            epapp="try_divide(sum(total_epa), sum(n_epa))",
        )
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def compute_fourth_down_aggression(plays: DataFrame) -> DataFrame:
    """Compare each team's fourth-down decisions with the league go rate in similar situations."""
    situation_keys = ["season", "to_go", "zone"]
    decisions = (
        plays.filter("down = 4")
        .withColumn("choice", fourth_down_decision())
        .dropna(subset=["offense_play", "distance", "yards_to_goal", "choice"])
    )
    group_cols = named(
        offense="offense_play",
        to_go="least(distance, 10)",
        zone="floor(yards_to_goal / 10)",
    )
    decision_counts = decisions.groupBy("season", *group_cols).agg(
        *named(
            n_decisions="count(*)",
            **{
                f"n_{name}": f"count_if(choice = '{name}')"
                for name in ("punt", "kick", "go")
            },
            n_converted="count_if(choice = 'go' AND yards_gained >= distance)",
        )
    )
    decision_counts = materialize(decision_counts, "fourth-downs")
    league_rates = decision_counts.groupBy(*situation_keys).agg(
        *named(go_rate="sum(n_go) / sum(n_decisions)")
    )
    return (
        skew_safe_join(decision_counts, league_rates, situation_keys)
        .groupBy("season", "offense")
        .agg(
            *named(
                **{
                    name: f"sum({name})"
                    for name in ("n_punt", "n_kick", "n_go", "n_converted")
                },
                expected_go="sum(n_decisions * go_rate)",
                aggression="try_divide(sum(n_go), sum(n_decisions * go_rate))",
            )
        )
    )


def compute_call_transitions(plays: DataFrame) -> DataFrame:
    """Compute how often a run or a pass follows each pair of calls within a drive."""
    calls = deduplicate_plays(
        plays.filter(is_scrimmage()).dropna(subset=["drive_id", "offense_play"]),
        "season",
        "drive_id",
        "epa",
        *named(offense="offense_play", next_call="if(pass = 1, 'P', 'R')"),
    )
    drive_ordering = Ordering(
        ["game_id", "drive_id", "offense"], ["play_seq"], games_within_task_limit(plays)
    )
    with_last_call = drive_ordering.previous(
        drive_ordering.split(calls), last_call="next_call"
    )
    with_previous_calls = drive_ordering.previous(
        with_last_call, previous_calls="concat(last_call, next_call)"
    )
    group_keys = ["season", "offense", "previous_calls"]
    counts = (
        with_previous_calls.filter("previous_calls IS NOT NULL")
        .groupBy(*group_keys, "next_call")
        .agg(*named(n_plays="count(*)", epapp="avg(epa)"))
    )
    share_expr = (
        f"n_plays / sum(n_plays) OVER (PARTITION BY {', '.join(group_keys)}) AS share"
    )
    return counts.selectExpr(*group_keys, "next_call", "n_plays", share_expr, "epapp")


@job
def opening_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offense's first 15 plays of a game with the rest, per season."""
    return summarize_script_phases(load_plays(spark, data_dir))


@job
def situation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls and efficiency by season, offense, down and distance, with all subtotals."""
    return build_situation_cube(load_plays(spark, data_dir))


@job
def fourth_down_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's fourth-down go rate with the league's in similar situations."""
    return compute_fourth_down_aggression(load_plays(spark, data_dir))


@job
def play_call_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each offense's next call, and its efficiency, after each pair of calls in a drive."""
    return compute_call_transitions(load_plays(spark, data_dir))
