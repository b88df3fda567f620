"""Data quality checks: file audits, play validation, feed reconciliation and drift profiling."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.expressions import named, explode_rows
from chaincrew.functions.plays import is_late_arriving
from chaincrew.operators.columns import columns_of_type, nan_to_null
from chaincrew.operators.sieve import find_duplicate_keys, split_by_key_filter
from chaincrew.sources.audit import audit_files
from chaincrew.sources.feeds import (
    FeedError,
    has_feed,
    list_files,
    read_feed,
    relative_file_name,
)
from chaincrew.sources.schemas import FEEDS
from chaincrew.sources.tables import Table
from chaincrew.sources.workspace import materialize, resolve_output_dir

_PLAY_TYPE_FLAGS = ("rush", "pass", "punt", "kickoff_play")

# Maps each violation name to the predicate a valid play must satisfy. A null result is a violation.
_FEED_RULES = {
    "bad_flags": " AND ".join(f"{flag} IN (0, 1)" for flag in _PLAY_TYPE_FLAGS)
    + f" AND 0L + {' + '.join(_PLAY_TYPE_FLAGS)} <= 1",
    "bad_gain": "yards_gained IS NULL OR yards_gained BETWEEN -100 AND 100",
    "bad_situation": "NOT (rush <=> 1 OR pass <=> 1)"
    " OR (down BETWEEN 1 AND 4 AND distance BETWEEN 1 AND 99)",
    "no_drive": "drive_id IS NOT NULL",
}
_SCHEDULE_RULES = {
    "unknown_game": "game IS NOT NULL",
    "wrong_teams": "game IS NULL"
    " OR (offense_play = game.home_team AND defense_play = game.away_team)"
    " OR (offense_play = game.away_team AND defense_play = game.home_team)",
    "wrong_week": "game IS NULL OR (year = game.season AND week = game.week)",
}
PLAY_RULES = _FEED_RULES | _SCHEDULE_RULES
# The play columns needed to evaluate the schedule rules.
_GAME_REFERENCE_COLUMNS = ("game_id", "year", "week", "offense_play", "defense_play")


def find_faults(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Deduplicate plays, adding the row count (``copies``) and sorted violations (``faults``).

    Duplicate keys and schedule conflicts are first detected on a narrow projection. Only the plays
    they may affect are shuffled as full rows; all others are unique and match the schedule.
    """
    schedule = games.selectExpr(
        "game_id", "struct(season, week, home_team, away_team) AS game"
    )
    suspect_plays, remaining_plays = split_by_key_filter(
        plays,
        materialize(
            find_duplicate_keys(plays, ["game_id", "play_seq"]), "repeated-plays"
        ),
        materialize(_find_schedule_conflicts(plays, schedule), "disputed-claims"),
    )
    deduplicated = suspect_plays.groupBy(*plays.columns).agg(*named(copies="count(*)"))
    with_schedule = deduplicated.join(schedule, "game_id", "left")
    return with_schedule.selectExpr(
        "* EXCEPT (game)", _build_violations_expr(PLAY_RULES)
    ).unionByName(
        remaining_plays.selectExpr(
            "*", "1L AS copies", _build_violations_expr(_FEED_RULES)
        )
    )


def _find_schedule_conflicts(plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return game references that are missing from, duplicated in or at odds with the schedule."""
    game_refs = (
        plays.select(*_GAME_REFERENCE_COLUMNS)
        .distinct()
        .join(schedule, "game_id", "left")
    )
    passes_rules = " AND ".join(
        f"({rule}) <=> true" for rule in _SCHEDULE_RULES.values()
    )
    validated = game_refs.groupBy(*_GAME_REFERENCE_COLUMNS).agg(
        *named(holds=f"count(*) = 1 AND every({passes_rules})")
    )
    return validated.filter("NOT holds").drop("holds")


def _build_violations_expr(rules: Mapping[str, str]) -> str:
    checks = (
        f"if({rule}, NULL, '{violation}')" for violation, rule in sorted(rules.items())
    )
    return f"array_compact(array({', '.join(checks)})) AS faults"


def reconcile_feeds(games: DataFrame, plays: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one row per game found in any feed, with its record counts from each feed."""
    play_counts = (
        plays.groupBy("game_id", "play_seq", is_late_arriving().alias("late"))
        .count()
        .groupBy("game_id")
        .agg(
            *named(
                n_play_rows="sum(count)",
                n_plays="count(*)",
                n_missing_plays="greatest(max(play_seq), 0) - count_if(play_seq >= 1)",
                n_late_plays="count_if(late)",
            )
        )
    )
    score_mismatch = "home_score <> home_points OR away_score <> away_points"
    quote_counts = (
        quotes.groupBy("game_id", "home_score", "away_score")
        .count()
        .join(games, "game_id", "left")
        .groupBy("game_id")
        .agg(
            *named(
                n_quotes="sum(count)",
                n_score_conflicts=f"sum(if({score_mismatch}, count, 0))",
            )
        )
    )
    schedule = games.selectExpr("game_id", "true AS listed", "season")
    count_cols = [*play_counts.columns[1:], *quote_counts.columns[1:]]
    return (
        schedule.join(play_counts, "game_id", "full")
        .join(quote_counts, "game_id", "full")
        .selectExpr(
            "game_id",
            "listed IS NOT NULL AS in_schedule",
            "season",
            *[f"coalesce({name}, 0) AS {name}" for name in count_cols],
        )
    )


def profile_columns(df: DataFrame, group_col: str) -> DataFrame:
    """Compute counts, range, mean, and lenient and strict sums of each int and double column.

    All columns are aggregated by ``group_col`` in one pass, and only the small result is unpivoted.
    """
    numeric_cols = [
        name for name in columns_of_type(df, "int", "double") if name != group_col
    ]
    agg_exprs = {
        f"{aggregate}_{i}": f"{aggregate}(double(`{name}`))"
        for i, name in enumerate(numeric_cols)
        for aggregate in ("count", "min", "max", "sum")
    }
    profiles = [
        {
            "column_name": repr(name),
            "n_rows": "size",
            "n_missing": f"size - count_{i}",
            "min_value": f"min_{i}",
            "max_value": f"max_{i}",
            "mean_value": f"try_divide(sum_{i}, count_{i})",
            "lenient_sum": f"coalesce(sum_{i}, 0)",
            "strict_sum": f"if(count_{i} = size, sum_{i}, NULL)",
        }
        for i, name in enumerate(numeric_cols)
    ]
    wide_df = (
        nan_to_null(df).groupBy(group_col).agg(*named(size="count(*)", **agg_exprs))
    )
    return wide_df.select(group_col, explode_rows(*profiles))


@job
def validate_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every play, publish the clean ones and quarantine the rest with their violations.

    A single write produces ``checked_plays/verdict=clean`` and ``checked_plays/verdict=quarantine``,
    each partitioned by year, so every play is in exactly one and both are published together.
    """
    validated = find_faults(
        read_feed(spark, data_dir, "plays"), read_feed(spark, data_dir, "games")
    )
    classified = validated.selectExpr(
        "*", "if(size(faults) = 0, 'clean', 'quarantine') AS verdict"
    )
    path = f"{resolve_output_dir(spark, output_dir)}/checked_plays"
    stored = Table(spark, path, "verdict", then_by=["year"]).overwrite(classified)
    return stored.selectExpr(
        "game_id",
        "play_seq",
        "year",
        "copies",
        "faults",
        "verdict = 'clean' AS is_clean",
    )


@job
def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feeds per game: unknown games, missing or late plays, conflicting scores."""
    return reconcile_feeds(
        *[
            read_feed(spark, data_dir, feed)
            for feed in ("games", "plays", "betting_lines")
        ]
    )


@job
def profile_play_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric play column by year to detect drift and nulls that reach the totals."""
    return profile_columns(
        read_feed(spark, data_dir, "plays", extra_columns=True), "year"
    )


@job
def audit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feed file with its row count and flag missing columns or type mismatches."""
    feed_dirs = {feed: data_dir for feed in FEEDS if has_feed(spark, data_dir, feed)}
    if not feed_dirs:
        raise FeedError(f"There are no feeds in {data_dir}")
    file_listing = reduce(
        DataFrame.union, [list_files(spark, data_dir, feed) for feed in feed_dirs]
    )
    return audit_files(file_listing, feed_dirs).select(
        "feed", relative_file_name(), "n_bytes", "n_rows", "fault"
    )
