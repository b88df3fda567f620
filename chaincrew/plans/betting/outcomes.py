"""Team performance against the spread (ATS) and provider line accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.expressions import named
from chaincrew.operators.ordered import exact_median
from chaincrew.plans.betting.lines import get_closing_quotes
from chaincrew.plans.schedule.game_info import game_info_rows
from chaincrew.plans.schedule.games import explode_by_team, filter_scored_games
from chaincrew.settings import SEASONS
from chaincrew.sources.feeds import read_feed
from chaincrew.sources.workspace import materialize

# The report clamps the rest differential to one week in either direction.
MAX_REST_GAP = 7


def compute_ats_records(game_info: DataFrame) -> DataFrame:
    """Count covers, fails, pushes, overs and unders in graded games per season and team."""
    graded_games = game_info.filter(
        "result + spread IS NOT NULL AND home_team <> away_team"
    )
    team_games = explode_by_team(graded_games).selectExpr(
        "*",
        "if(side = 'home', 1, -1) * (home_score + spread - away_score) AS cover_margin",
    )
    return team_games.groupBy("season", "team").agg(
        *named(
            covers="count_if(cover_margin > 0)",
            fails="count_if(cover_margin < 0)",
            pushes="count_if(cover_margin = 0)",
            cover_rate="try_divide(count_if(cover_margin > 0), count_if(cover_margin <> 0))",
            mean_cover_margin="avg(cover_margin)",
            overs="count_if(home_score + away_score > over_under)",
            unders="count_if(home_score + away_score < over_under)",
        )
    )


def compute_provider_errors(quotes: DataFrame, games: DataFrame) -> DataFrame:
    """Compute closing line error metrics against final scores, per season and provider."""
    keys = ["season", "provider"]
    errors = get_closing_quotes(quotes, filter_scored_games(games)).select(
        *keys,
        *named(
            error="result + spread",
            miss="abs(result + spread)",
            total_miss="abs(over_under - points)",
        ),
    )
    errors = materialize(errors, "closing-errors")
    error_metrics = errors.groupBy(*keys).agg(
        *named(
            n_games="count(*)",
            bias="avg(error)",
            mae="avg(miss)",
            rmse="sqrt(avg(error * error))",
            total_mae="avg(total_miss)",
        )
    )
    report = error_metrics.join(
        exact_median(errors, keys, "miss", "median_abs_error"), keys
    )
    return report.select(
        *keys, "n_games", "bias", "mae", "rmse", "median_abs_error", "total_mae"
    )


def summarize_results_by_rest(game_info: DataFrame) -> DataFrame:
    """Aggregate home margins and cover margins by rest differential and neutral-site flag."""
    rest_gap = named(
        rest_gap=f"greatest(least(home_rest - away_rest, {MAX_REST_GAP}), -{MAX_REST_GAP})"
    )
    return (
        game_info.filter("result IS NOT NULL")
        .groupBy(*rest_gap, "neutral_site")
        .agg(
            *named(
                n_games="count(*)",
                mean_margin="avg(result)",
                home_win_rate="avg(int(result > 0))",
                n_priced="count(spread)",
                mean_cover_margin="avg(result + spread)",
            )
        )
    )


@job
def spread_records(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Compute each team's season record against the spread and the total."""
    return compute_ats_records(game_info_rows(spark, data_dir, seasons))


@job
def provider_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare providers by the error of their closing spreads and totals against final scores."""
    return compute_provider_errors(
        read_feed(spark, data_dir, "betting_lines"), read_feed(spark, data_dir, "games")
    )


@job
def rest_advantage(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Measure the effect of extra rest on margins and on results against the spread."""
    return summarize_results_by_rest(game_info_rows(spark, data_dir, seasons))
