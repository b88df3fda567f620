"""Walk-forward betting backtest that retrains the model before each week of games."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, when

from chaincrew.catalog import job
from chaincrew.functions.expressions import named
from chaincrew.functions.numbers import is_finite
from chaincrew.plans.adjustment.observations import exposure_rates, postseason_last
from chaincrew.plans.adjustment.pregame import build_pregame_features
from chaincrew.plans.refresh import PLAY_PRODUCTS, feeds_of, publish
from chaincrew.plans.schedule.games import WEEK_ORDINAL
from chaincrew.plans.upkeep import Run
from chaincrew.settings import SEASONS
from chaincrew.sources.workspace import materialize

# Units risked to win one unit (-110 odds).
STAKE = 1.1

_STRENGTH_FEATURES = ("offense_epa", "defense_epa", "talent", "total_usage")
# Regularization strength, as a number of pseudo-games in which no feature has any effect.
_PRIOR_GAMES = 30


def _build_feature_exprs() -> list[str]:
    """Return SQL for home-minus-away features. Null strengths are imputed as 0 and flagged."""
    templates = ["ln(1 + {side}_rest)"]
    for name in _STRENGTH_FEATURES:
        templates += [f"coalesce({{side}}_{name}, 0)", f"int({{side}}_{name} IS NULL)"]
    # Early-season ratings are based on few games, whereas week 0 ratings use a full season.
    net_epa = "{side}_offense_epa - {side}_defense_epa"
    templates.append(f"coalesce(try_divide({net_epa}, {{side}}_rating_week), 0)")
    return [
        f"double({template.format(side='home')} - {template.format(side='away')})"
        for template in templates
    ]


def predict_walk_forward(games: DataFrame) -> DataFrame:
    """Predict each game's ``result`` with a ridge model trained on all games from earlier weeks.

    The sufficient statistics are additive across weeks, so a single aggregation by ``season`` and
    ``slate`` is enough to fit any number of models. ``games`` is scanned twice.
    """
    strength_cols = [
        f"{side}_{name}" for side in ("home", "away") for name in _STRENGTH_FEATURES
    ]
    cleaned_df = games.withColumns(
        {name: when(is_finite(name), col(name)) for name in strength_cols}
    )
    exprs = ["1D", *_build_feature_exprs(), "double(result)"]
    encoded_df = cleaned_df.select(
        "*", *named(**{f"x{i}": expr for i, expr in enumerate(exprs)})
    )
    index_pairs = list(combinations_with_replacement(range(len(exprs)), 2))
    moments_sql = ", ".join(
        f"sum(if(result IS NULL, 0, x{i} * x{j}))" for i, j in index_pairs
    )
    weekly_moments = encoded_df.groupBy("season", "slate").agg(
        *named(sums=f"array({moments_sql})")
    )

    moments = np.zeros((len(exprs), len(exprs)))
    models = []
    for week in sorted(weekly_moments.collect()):
        models.append(
            (week.season, week.slate, *_fit_ridge(moments + np.triu(moments, 1).T))
        )
        moments[np.triu_indices(len(exprs))] += week.sums
    schema = "season int, slate long, n_train long, baseline_margin double, weights array<double>"
    models_df = broadcast(games.sparkSession.createDataFrame(models, schema))
    margin_sql = " + ".join(f"weights[{i}] * x{i}" for i in range(len(exprs) - 1))
    return encoded_df.join(models_df, ["season", "slate"]).select(
        *games.columns,
        "n_train",
        "baseline_margin",
        *named(predicted_margin=margin_sql),
    )


def _fit_ridge(moments: np.ndarray) -> tuple[int, float, list[float]]:
    """Fit a ridge model; return the game count, mean result and coefficients (intercept first)."""
    n_games = int(moments[0, 0])
    means = moments[0] / max(n_games, 1)
    centered = moments - np.outer(moments[0], means)
    variances = np.diag(centered)[1:-1] / max(n_games, 1)
    penalties = _PRIOR_GAMES * variances + 1e-9 * (1 + np.diag(moments)[1:-1])
    weights = np.linalg.solve(
        centered[1:-1, 1:-1] + np.diag(penalties), centered[1:-1, -1]
    )
    # Floating-point summation order is nondeterministic; rounding keeps the picks reproducible.
    coefficients = np.append(means[-1] - weights @ means[1:-1], weights).round(7)
    return n_games, float(means[-1]), coefficients.tolist()


def settle_bets(predictions: DataFrame) -> DataFrame:
    """Pick the side predicted to cover the spread and compute the profit of each bet."""
    pick_sign = "sign(predicted_margin + spread)"
    outcome_sign = f"nullif({pick_sign}, 0) * sign(result + spread)"
    return predictions.select(
        "game_id",
        "season",
        "week",
        "spread",
        "result",
        "n_train",
        "baseline_margin",
        "predicted_margin",
        *named(
            pick=f"CASE {pick_sign} WHEN 1 THEN 'home' WHEN -1 THEN 'away' END",
            profit=f"CASE {outcome_sign} WHEN 1 THEN 1D WHEN 0 THEN 0D WHEN -1 THEN -{STAKE}D END",
        ),
    )


@job
def walk_forward_bets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
) -> DataFrame:
    """Retrain before each week, pick every game against the spread and settle the bets.

    Features come from the product tables in the output directory, which are refreshed first.
    """
    run = Run.start(spark, data_dir, output_dir, feeds_of(PLAY_PRODUCTS), seasons)
    products = publish(run, PLAY_PRODUCTS)
    rates = exposure_rates(products["game_stats"], run.teams())
    _, postseason_week = postseason_last(rates)
    features = build_pregame_features(
        products["game_info"].selectExpr("*", f"{WEEK_ORDINAL} AS slate"),
        products["opp_adj"],
        products["preseason_stats"],
        postseason_week,
        carried=["slate"],
    )
    return settle_bets(predict_walk_forward(materialize(features, "pregame-features")))
