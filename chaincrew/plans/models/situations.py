"""Play-level models: win probability, field-goal probability and expected drive points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from chaincrew.catalog import job
from chaincrew.functions.expressions import named
from chaincrew.functions.plays import is_field_goal, field_goal_made
from chaincrew.operators.joins import skew_safe_join
from chaincrew.operators.regression import ModelInput, LinearModel, fit_linear_model
from chaincrew.plans.models.registry import save_model
from chaincrew.settings import LATEST_SEASON
from chaincrew.sources.feeds import deduplicate_plays, load_plays, read_feed
from chaincrew.sources.schemas import GAMES

VALID_YARD_RANGE = "BETWEEN 0 AND 100"
PERIOD = ModelInput("period", unknown=2, possible=">= 1")
SCORE_DIFF = ModelInput("score_diff", unknown=0)
FIELD_POSITION = ModelInput("yards_to_goal", unknown=70, possible=VALID_YARD_RANGE)
WIN_PROBABILITY_INPUTS = (
    SCORE_DIFF,
    FIELD_POSITION,
    ModelInput("down", unknown=1, possible="BETWEEN 1 AND 4"),
    ModelInput("site", unknown=0),
    ModelInput("elo_edge", unknown=0),
)
CLOCK = ModelInput("seconds_left", unknown=450, possible="BETWEEN 0 AND 900")
TIMEOUT_EDGE = ModelInput("timeout_edge", unknown=0)

# Overtime weights add to the fourth-quarter weights, the fallback if no game went to overtime.
_PERIOD_CONDITIONS = ("= 1", "= 2", "= 3", ">= 4", ">= 5")


def build_play_situations(
    plays: DataFrame, games: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Deduplicate plays and add schedule features from the offense's perspective.

    ``side`` is 1 for the home team and -1 for the away team; ``site`` equals ``side``, or 0 at a
    neutral site. Both, along with ``elo_edge`` and ``won``, are null unless the offense matches
    exactly one of the teams. Columns of ``games`` outside the schedule schema are passed through.
    """
    deduped = deduplicate_plays(
        plays,
        "season",
        "offense_play",
        "period",
        "score_diff",
        "down",
        "distance",
        "yards_to_goal",
        *extra_cols,
    )
    side_expr = "nullif(int(offense_play = home_team) - int(offense_play = away_team), 0) AS side"
    joined = skew_safe_join(
        deduped, games.drop("season"), "game_id", "left"
    ).selectExpr("*", side_expr)
    return joined.select(
        *deduped.columns,
        *[name for name in games.columns if name not in GAMES],
        "side",
        *named(
            site="side * int(NOT neutral_site <=> true)",
            elo_edge="side * (bigint(home_pregame_elo) - away_pregame_elo)",
            won="int(nullif(side * sign(bigint(home_points) - away_points), 0) > 0)",
        ),
    )


def fit_win_probability(
    plays: DataFrame,
    inputs: Sequence[ModelInput] = WIN_PROBABILITY_INPUTS,
    with_clock: bool = False,
) -> LinearModel:
    """Fit a logistic model of ``won`` on the output of ``build_play_situations``.

    Every input has a separate weight in each quarter and in overtime, so that possession, field
    position and score stay comparable as time runs out. ``with_clock`` adds interaction terms that
    let those three and the timeouts gain weight during the fourth quarter; overtime is treated as
    the end of that quarter.
    """
    conditions = [f"{PERIOD.value} {cond}" for cond in _PERIOD_CONDITIONS]
    terms = [f"int({cond})" for cond in conditions[1:]]
    terms += [
        f"if({cond}, {feature.value}, 0)" for feature in inputs for cond in conditions
    ]
    features = [PERIOD, *inputs]
    if with_clock:
        seconds_left = f"if({PERIOD.value} = 4, {CLOCK.value}, 0)"
        urgency = f"if({PERIOD.value} >= 4, sqrt(900 / ({seconds_left} + 60)), 0)"
        terms += [
            urgency,
            *[
                f"{urgency} * {feature.value}"
                for feature in (SCORE_DIFF, FIELD_POSITION, TIMEOUT_EDGE)
            ],
        ]
        features += [CLOCK, TIMEOUT_EDGE]
    training = plays.filter("won IS NOT NULL").select(
        "won", *[feature.column for feature in features]
    )
    return fit_linear_model(training, terms, "won", ceiling=1, prior=0.5)


def select_field_goal_attempts(plays: DataFrame) -> DataFrame:
    """Return deduplicated field-goal attempts with a ``made`` label."""
    return deduplicate_plays(
        plays.filter(is_field_goal()),
        "season",
        "yards_to_goal",
        "fg_make_prob",
        field_goal_made().alias("made"),
    )


def fit_field_goal_model(attempts: DataFrame) -> LinearModel:
    """Fit a logistic model of ``made`` that is non-increasing in distance."""
    distance = ModelInput("yards_to_goal", unknown=20).value
    training = attempts.select("yards_to_goal", "made")
    model = fit_linear_model(training, [distance], "made", ceiling=1)
    if model.weights.get(distance, 0) > 0:
        return fit_linear_model(training.select("made"), [], "made", ceiling=1)
    return model


def label_drive_points(plays: DataFrame) -> DataFrame:
    """Deduplicate plays with a valid down and field position and label them with drive points."""
    valid_plays = plays.filter(
        """down BETWEEN 1 AND 4 AND distance BETWEEN 1 AND 99 AND yards_to_goal BETWEEN 1 AND 99
           AND drive_result IS NOT NULL"""
    )
    points = named(
        drive_points="CASE drive_result WHEN 'TD' THEN 7 WHEN 'FG' THEN 3 ELSE 0 END"
    )
    return deduplicate_plays(
        valid_plays, "season", "down", "distance", "yards_to_goal", *points
    )


def fit_expected_points(plays: DataFrame) -> LinearModel:
    """Fit a logistic model of drive points as a fraction of 7, so predictions stay in range."""
    field_pos = "yards_to_goal / 100"
    terms = [
        f"pow({field_pos}, 2)",
        "ln(yards_to_goal)",
        *[f"int(down = {n})" for n in (2, 3, 4)],
    ]
    terms += [
        f"if(down = {n}, {x}, 0)"
        for n in (1, 2, 3, 4)
        for x in (field_pos, "ln(distance)")
    ]
    training = plays.select("down", "distance", "yards_to_goal", "drive_points")
    return fit_linear_model(training, terms, "drive_points", ceiling=7)


@job
def win_probability_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = LATEST_SEASON,
) -> DataFrame:
    """Train and save the offense's win probability model, and score plays from ``season`` on."""
    plays = build_play_situations(
        load_plays(spark, data_dir), read_feed(spark, data_dir, "games")
    )
    plays = plays.filter(
        "period IS NOT NULL AND score_diff IS NOT NULL AND won IS NOT NULL"
    )
    model = fit_win_probability(plays.filter(f"season < {season:d}"))
    save_model(spark, output_dir, "win_probability", model)
    return plays.filter(f"season >= {season:d}").select(
        "game_id",
        "play_seq",
        "won",
        lit(model.baseline).alias("baseline_prob"),
        model.predict().alias("win_prob"),
    )


@job
def field_goal_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = LATEST_SEASON,
) -> DataFrame:
    """Train and save a field-goal model on distance, and impute the feed's missing probabilities."""
    attempts = select_field_goal_attempts(load_plays(spark, data_dir))
    attempts = attempts.selectExpr("*", f"season < {season:d} AS is_training")
    model = fit_field_goal_model(attempts.filter("is_training"))
    save_model(spark, output_dir, "field_goal", model)
    return attempts.withColumn("model_prob", model.predict()).selectExpr(
        "game_id",
        "play_seq",
        "yards_to_goal",
        "made",
        "is_training",
        "fg_make_prob IS NULL AS was_filled",
        "model_prob",
        "coalesce(fg_make_prob, model_prob) AS filled_prob",
    )


@job
def expected_points_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = LATEST_SEASON,
) -> DataFrame:
    """Train and save a model of expected drive points from down, distance and field position."""
    plays = label_drive_points(load_plays(spark, data_dir))
    model = fit_expected_points(plays.filter(f"season < {season:d}"))
    save_model(spark, output_dir, "expected_points", model)
    holdout = plays.filter(f"season >= {season:d}").drop("season")
    return holdout.withColumns(
        {"baseline_points": lit(model.baseline), "expected_points": model.predict()}
    )
