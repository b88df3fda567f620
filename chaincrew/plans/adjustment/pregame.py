"""Point-in-time pregame features for both teams, and a backtest against game results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.aggregates import correlation
from chaincrew.functions.expressions import named
from chaincrew.operators.joins import skew_safe_join
from chaincrew.plans.adjustment.observations import EPA_ONLY, load_observations
from chaincrew.plans.adjustment.opp_adj import weekly_ratings
from chaincrew.plans.efficiency.game_stats import load_matchups
from chaincrew.plans.efficiency.preseason import TEAM_SEASON_KEYS, join_roster_features
from chaincrew.plans.schedule.game_info import game_info_rows
from chaincrew.settings import SEASONS
from chaincrew.sources.feeds import load_talent, load_usage
from chaincrew.sources.tables import Table

# Rating differences below this threshold are numerical noise from the solver.
_MIN_RANGE = 1e-4


def build_pregame_features(
    game_info: DataFrame,
    ratings: DataFrame,
    preseason: DataFrame,
    postseason_week: int,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Join each game to both teams' roster features and latest ratings from before its week.

    Weekly ratings are collected into one array per team and season, so the as-of lookup runs within
    the game's row and the join does not fan out over all earlier weeks. ``carried`` lists additional
    ``game_info`` columns to pass through.
    """
    rating_history = (
        ratings.filter(f"week < {postseason_week}")
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(*named(weeks="collect_list(struct(week, offense_epa, defense_epa))"))
    )
    team_features = rating_history.join(
        preseason.select(*TEAM_SEASON_KEYS, "talent", "total_usage"),
        TEAM_SEASON_KEYS,
        "full",
    )
    games = game_info.select(
        "game_id",
        "season",
        "week",
        "spread",
        "home_rest",
        "away_rest",
        "result",
        "season_type",
        "home_team",
        "away_team",
        *carried,
    )
    latest_rating_sql = "array_max(filter(weeks, rated -> season_type <> 'regular' OR rated.week < week))"
    for side in ("home", "away"):
        side_features = team_features.withColumnRenamed("team", f"{side}_team")
        joined_df = skew_safe_join(
            games, side_features, ["season", f"{side}_team"], "left"
        )
        games = joined_df.selectExpr("*", f"{latest_rating_sql} AS known").selectExpr(
            *games.columns,
            f"known.week AS {side}_rating_week",
            f"known.offense_epa AS {side}_offense_epa",
            f"known.defense_epa AS {side}_defense_epa",
            f"talent AS {side}_talent",
            f"total_usage AS {side}_total_usage",
        )
    return games.drop("season_type", "home_team", "away_team")


def load_pregame_features(
    spark: SparkSession, data_dir: str, seasons: Sequence[int]
) -> DataFrame:
    """Build pregame features from the raw feeds, computing only the required upstream columns."""
    observations = load_observations(spark, data_dir, seasons, EPA_ONLY)
    preseason = join_roster_features(
        load_matchups(spark, data_dir, seasons).select(*TEAM_SEASON_KEYS).distinct(),
        load_usage(spark, data_dir, seasons),
        load_talent(spark, data_dir, seasons),
    )
    return build_pregame_features(
        game_info_rows(spark, data_dir, seasons),
        weekly_ratings(observations),
        preseason,
        observations.postseason_week,
    )


def backtest(features: DataFrame) -> DataFrame:
    """Per season, correlate rating edge and spread with margin, and edge with cover margin."""
    edge_sql = (
        "(home_offense_epa + away_defense_epa) - (away_offense_epa + home_defense_epa)"
    )
    games = features.select(
        "season",
        "result",
        *named(edge=edge_sql, market="-spread", cover="result + spread"),
    )
    correlations = {
        f"{x}_{y}_corr": f"""if(
            count(*) >= 3 AND least(max({x}) - min({x}), max({y}) - min({y})) >= {_MIN_RANGE},
            {correlation(x, y)}, NULL)"""
        for x, y in (("edge", "result"), ("market", "result"), ("edge", "cover"))
    }
    return (
        games.dropna().groupBy("season").agg(*named(n_games="count(*)", **correlations))
    )


@job
def pregame_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
) -> DataFrame:
    """Publish one model-ready row per game, using only ratings from before the game's week."""
    features = load_pregame_features(spark, data_dir, seasons)
    return Table.named(spark, output_dir, "pregame_features").overwrite(features)


@job
def rating_backtest(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Test per season whether pregame ratings predict margins and add signal beyond the spread."""
    return backtest(load_pregame_features(spark, data_dir, seasons))
