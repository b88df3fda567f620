"""Validate the published ratings against the schedule and the play-by-play data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from chaincrew.catalog import job
from chaincrew.functions.aggregates import correlation, slope
from chaincrew.functions.expressions import named
from chaincrew.functions.plays import is_scrimmage
from chaincrew.operators.columns import nan_to_null
from chaincrew.plans.schedule.games import build_countable_results, filter_fbs_rows
from chaincrew.sources.feeds import load_plays, read_feed


def audit_history(history: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return a status for every team-game that is in the history or expected for its seasons."""
    seasons = broadcast(history.select("season").distinct())
    fbs_results = filter_fbs_rows(
        build_countable_results(games.join(seasons, "season", "left_semi")),
        teams,
        ["team"],
    )
    expected = fbs_results.selectExpr(
        "game_id", "team", "concat(points, '-', points - result) AS score"
    )
    actual = (
        history.dropna(subset=["game_id", "team"])
        .groupBy("game_id", "team")
        .agg(*named(copies="count(*)", published="max(final_score)"))
    )
    status = """CASE WHEN score IS NULL THEN 'unexpected'
                     WHEN copies IS NULL THEN 'missing'
                     WHEN copies > 1 THEN 'repeated'
                     WHEN published = score THEN 'ok'
                     ELSE 'score_differs' END"""
    return expected.join(actual, ["game_id", "team"], "full").select(
        "game_id",
        "team",
        *named(n_rows="coalesce(copies, 0)", expected_score="score", status=status),
    )


def compare_ratings_with_epa(history: DataFrame, plays: DataFrame) -> DataFrame:
    """Regress team-game offense ratings on EPA per play, separately for each season."""
    keys = ["game_id", "team", "season"]
    scrimmage = plays.filter(is_scrimmage()).withColumnRenamed("offense_play", "team")
    team_epa = scrimmage.groupBy(*keys).agg(*named(epapp="avg(epa)"))
    ratings = (
        nan_to_null(history).groupBy(*keys).agg(*named(rating="avg(offense_rating)"))
    )
    pairs = team_epa.join(ratings, keys).filter(
        "epapp IS NOT NULL AND rating IS NOT NULL"
    )
    return pairs.groupBy("season").agg(
        *named(
            n_pairs="count(*)",
            correlation=correlation("epapp", "rating"),
            slope=slope("epapp", "rating"),
            intercept=f"avg(rating) - {slope('epapp', 'rating')} * avg(epapp)",
        )
    )


@job
def rating_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, unexpected, duplicate and stale team-games in the published history."""
    return audit_history(
        *[
            read_feed(spark, data_dir, feed)
            for feed in ("rating_history", "games", "teams")
        ]
    )


@job
def ratings_vs_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per season how well the published offense ratings agree with EPA per play."""
    history = read_feed(spark, data_dir, "rating_history")
    return compare_ratings_with_epa(history, load_plays(spark, data_dir))
