"""The ``preseason_stats`` product: team features available before the season starts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.aggregates import correlation, slope
from chaincrew.functions.expressions import named
from chaincrew.operators.joins import skew_safe_join
from chaincrew.operators.ordered import rank_rows
from chaincrew.plans.efficiency.game_stats import GAME_STATS_FEEDS, load_matchups
from chaincrew.plans.efficiency.metrics import SEASON_KEYS, load_season_metrics
from chaincrew.plans.schedule.fetches import get_schedule_feeds
from chaincrew.plans.upkeep import FEED_KICK_SCORES
from chaincrew.settings import (
    MIN_SEASON_PLAYS,
    SEASONS,
    DEFAULT_OPTIONS,
    ProductOptions,
)
from chaincrew.sources.audit import check_feeds
from chaincrew.sources.feeds import load_talent, load_usage
from chaincrew.sources.tables import Table

ROSTER_FEEDS = ("returning_usage", "team_talent")
# The product's input feeds, in addition to the schedule.
PRESEASON_FEEDS = (*GAME_STATS_FEEDS, *ROSTER_FEEDS)
TEAM_SEASON_KEYS = ["season", "team"]

# The season rates that carry over as priors.
PRIOR_RATES = (
    "epapp",
    "epapp_pass",
    "epapp_rush",
    "explosiveness",
    "sr",
    "sr_rush",
    "sr_pass",
    "rush_rate",
    "havoc",
    "td_rate",
    "to_rate",
    "first_down_rate",
    "ypp",
    "available_yard_perc",
    "penalty_rate",
    "garbage_rate",
)


def select_season_rates(season_efficiency: DataFrame) -> DataFrame:
    """Select the rates used as priors per team, season and side, excluding null teams."""
    teams = season_efficiency.filter("team IS NOT NULL")
    rates = teams.selectExpr("*", "try_divide(n_rush, n_rush + n_pass) AS rush_rate")
    return rates.select(*SEASON_KEYS, *PRIOR_RATES)


def get_previous_season_rates(season_efficiency: DataFrame) -> DataFrame:
    """Pivot each team's offense and defense rates into one row keyed by the following season.

    Rates shift by exactly one season, so they are never carried forward across a missing season.
    """
    pivot_exprs = {
        f"last_season_{rate}_{side}": f"max(if(side = '{side}', {rate}, NULL))"
        for side in ("offense", "defense")
        for rate in PRIOR_RATES
    }
    by_next_season = select_season_rates(season_efficiency).groupBy(
        *named(season="season + 1"), "team"
    )
    return by_next_season.agg(*named(**pivot_exprs))


def join_roster_features(
    team_seasons: DataFrame, usage: DataFrame, talent: DataFrame
) -> DataFrame:
    """Left-join returning usage and talent on season and exact team name.

    Talent columns whose names collide with existing columns are prefixed with ``talent_``.
    """
    with_usage = team_seasons.join(usage, TEAM_SEASON_KEYS, "left")
    renames = {
        name: f"talent_{name}"
        for name in talent.drop(*TEAM_SEASON_KEYS).columns
        if name in with_usage.columns
    }
    return with_usage.join(talent.withColumnsRenamed(renames), TEAM_SEASON_KEYS, "left")


def build_preseason_stats(
    matchups: DataFrame,
    season_efficiency: DataFrame,
    usage: DataFrame,
    talent: DataFrame,
) -> DataFrame:
    """Build one row per team-season in ``matchups``, with its priors and roster features."""
    team_seasons = matchups.select(*TEAM_SEASON_KEYS).distinct()
    with_priors = team_seasons.join(
        get_previous_season_rates(season_efficiency), TEAM_SEASON_KEYS, "left"
    )
    return join_roster_features(with_priors, usage, talent)


def compute_year_over_year_correlations(
    season_efficiency: DataFrame, min_plays: int = MIN_SEASON_PLAYS
) -> DataFrame:
    """Compute each rate's correlation and regression slope between a team's consecutive seasons."""
    rates = select_season_rates(season_efficiency.filter(f"n >= {min_plays}"))
    unpivoted = rates.unpivot(list(SEASON_KEYS), None, "metric", "value")
    pairs = _add_previous_season_value(unpivoted, ["side", "team", "metric"]).dropna()
    return pairs.groupBy("side", "metric").agg(
        *named(
            n_pairs="count(*)",
            correlation=correlation("earlier", "value"),
            slope=slope("earlier", "value"),
        )
    )


def rank_roster_metrics(usage: DataFrame, talent: DataFrame) -> DataFrame:
    """Return each usage and talent value with its rank, percentile and year-over-year change."""
    usage_values, talent_values = (
        feed.unpivot(TEAM_SEASON_KEYS, None, "feature", "value")
        for feed in (usage, talent)
    )
    values = (
        usage_values.union(talent_values)
        .dropna()
        .selectExpr("*", "-value AS descending")
    )
    group_keys = ["season", "feature"]
    team_counts = values.groupBy(*group_keys).agg(*named(n_teams="count(*)"))
    ranked = skew_safe_join(
        rank_rows(values, group_keys, ["descending"], "place"), team_counts, group_keys
    )
    return _add_previous_season_value(ranked, ["team", "feature"]).select(
        *TEAM_SEASON_KEYS,
        "feature",
        "value",
        *named(
            value_rank="int(place)",
            percentile="(n_teams - place + 1) / n_teams",
            change="value - earlier",
        ),
    )


def _add_previous_season_value(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``earlier``, the value exactly one season before. Assumes one row per key and season."""
    frame = "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY season {frame}"
    return df.selectExpr("*", f"max(value) OVER ({window_spec}) AS earlier")


@job
def preseason_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
    options: ProductOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish each team's previous-season rates with its returning usage and talent.

    Every file is audited first. The whole table is rebuilt; the weekly run updates it by season.
    """
    feeds = (*get_schedule_feeds(options.revised), *PRESEASON_FEEDS)
    check_feeds(spark, dict.fromkeys(feeds, data_dir), unneeded=FEED_KICK_SCORES)
    prior_seasons = [season for season in seasons if season + 1 in seasons]
    stats = build_preseason_stats(
        load_matchups(spark, data_dir, seasons, options.revised),
        load_season_metrics(spark, data_dir, prior_seasons),
        load_usage(spark, data_dir, seasons),
        load_talent(spark, data_dir, seasons, extra_columns=True),
    )
    return Table.named(spark, output_dir, "preseason_stats").overwrite(stats)


@job
def prior_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute previous-season rates for all divisions, including the season not yet scheduled."""
    return get_previous_season_rates(load_season_metrics(spark, data_dir))


@job
def metric_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year stability of each rate to identify useful priors."""
    return compute_year_over_year_correlations(load_season_metrics(spark, data_dir))


@job
def roster_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every team's returning usage and talent within its season."""
    return rank_roster_metrics(
        load_usage(spark, data_dir), load_talent(spark, data_dir)
    )
