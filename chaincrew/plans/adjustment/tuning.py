"""Ridge penalty tuning with expanding-window, week-ahead cross-validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaincrew.catalog import job
from chaincrew.functions.expressions import named, explode_rows
from chaincrew.operators.ridge import (
    fit_expanding_ridge,
    predict_ridge,
    summarize_cells,
)
from chaincrew.plans.adjustment.observations import (
    FACTORS,
    Observations,
    load_observations,
)
from chaincrew.settings import RIDGE_PENALTY
from chaincrew.sources.workspace import materialize

TUNING_SEASON = 2021
CANDIDATE_PENALTIES = (0.01, 0.05, RIDGE_PENALTY, 0.5, 1.5, 5.0)


def compute_forecast_errors(
    observations: Observations,
    season: int,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
) -> DataFrame:
    """Compute week-ahead RMSE for each metric and penalty, fitting all combinations together."""
    season_df = observations.rows.filter(col("season") == season)
    cell_stats = summarize_cells(
        season_df, ["season", "week", *FACTORS], observations.metrics
    )
    param_grid = [
        (metric, penalty) for metric in observations.metrics for penalty in penalties
    ]
    coefficients = fit_expanding_ridge(
        cell_stats, ["season"], "week", FACTORS, param_grid
    )
    coefficients = materialize(
        coefficients.withColumnRenamed("until", "week"), "tuning-models"
    )
    error_exprs = [
        {
            "metric": f"'{metric}'",
            "penalty": f"{penalty}D",
            "miss": f"prediction[{i}] - {metric}",
        }
        for i, (metric, penalty) in enumerate(param_grid)
    ]
    scores = (
        predict_ridge(season_df, coefficients, ["week"], FACTORS, len(param_grid))
        .select(explode_rows(*error_exprs))
        .groupBy("metric", "penalty")
        .agg(*named(n_predictions="count(*)", rmse="sqrt(avg(miss * miss))"))
    )
    return scores.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY metric ORDER BY rmse, penalty) = 1 AS is_best",
    )


@job
def ridge_penalty_tuning(
    spark: SparkSession,
    data_dir: str,
    season: int = TUNING_SEASON,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
) -> DataFrame:
    """Tune the ratings' ridge penalty on one season by predicting each week from earlier weeks."""
    return compute_forecast_errors(
        load_observations(spark, data_dir, [season]), season, penalties
    )
