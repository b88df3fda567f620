"""Regression model that predicts the home margin from pregame features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from chaincrew.catalog import job
from chaincrew.functions.numbers import is_finite
from chaincrew.operators.columns import rename_columns
from chaincrew.operators.joins import skew_safe_join
from chaincrew.operators.regression import LinearModel, fit_linear_model
from chaincrew.plans.efficiency.preseason import TEAM_SEASON_KEYS
from chaincrew.plans.models.registry import save_model
from chaincrew.settings import LATEST_SEASON
from chaincrew.sources.feeds import load_talent, load_usage, read_feed

_STRENGTH_FEATURES = ("pregame_elo", "talent", "total_usage")


def build_pregame_inputs(
    games: DataFrame, talent: DataFrame, usage: DataFrame
) -> DataFrame:
    """Add ``result`` and each side's talent and returning usage (null if unknown) to the games."""
    rosters = talent.join(
        usage.select(*TEAM_SEASON_KEYS, "total_usage"), TEAM_SEASON_KEYS, "full"
    )
    rosters = rosters.withColumns(
        {name: when(is_finite(name), col(name)) for name in ("talent", "total_usage")}
    )
    for side in ("home", "away"):
        side_rosters = rename_columns(rosters, f"{side}_{{}}", keep=["season"])
        games = skew_safe_join(games, side_rosters, ["season", f"{side}_team"], "left")
    return games.selectExpr("*", "home_points - away_points AS result")


def fit_margin_model(games: DataFrame) -> LinearModel:
    """Regress the home margin on the neutral-site flag and the home-away strength differences.

    Missing features are imputed as 0 and paired with a missing-value indicator, so the model
    learns the effective fill value.
    """
    terms = ["int(neutral_site <=> true)"]
    for name in _STRENGTH_FEATURES:
        terms.append(f"coalesce(home_{name}, 0D) - coalesce(away_{name}, 0D)")
        terms.append(f"int(home_{name} IS NULL) - int(away_{name} IS NULL)")
    feature_cols = [
        f"{side}_{name}" for side in ("home", "away") for name in _STRENGTH_FEATURES
    ]
    training = games.filter("result IS NOT NULL").select(
        "result", "neutral_site", *feature_cols
    )
    return fit_linear_model(training, terms, "result")


@job
def margin_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = LATEST_SEASON,
) -> DataFrame:
    """Train and save a margin model on earlier seasons, and score games from ``season`` on."""
    games = read_feed(spark, data_dir, "games")
    rosters = load_talent(spark, data_dir), load_usage(spark, data_dir)
    model = fit_margin_model(
        build_pregame_inputs(games.filter(f"season < {season:d}"), *rosters)
    )
    save_model(spark, output_dir, "margin", model)
    return build_pregame_inputs(games.filter(f"season >= {season:d}"), *rosters).select(
        "game_id",
        "season",
        "result",
        lit(model.baseline).alias("baseline_margin"),
        model.predict().alias("predicted_margin"),
    )
