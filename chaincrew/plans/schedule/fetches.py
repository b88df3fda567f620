"""Load the schedule and apply row-level revisions from later fetches."""

from pyspark.sql import DataFrame, SparkSession

from chaincrew.functions.expressions import named
from chaincrew.sources.feeds import read_feed
from chaincrew.sources.schemas import GAMES

FETCH_ORDER = ("fetched_at", "revision_id")


def add_null_fetch_metadata(games: DataFrame) -> DataFrame:
    """Add null ``fetched_at`` and ``revision_id`` columns, which sort before any real revision."""
    return games.selectExpr(
        "*", "cast(NULL AS timestamp_ntz) AS fetched_at", "bigint(NULL) AS revision_id"
    )


def get_latest_fetches(fetches: DataFrame, **aggregates: str) -> DataFrame:
    """Return the full row of each game's latest fetch, breaking ties by highest revision."""
    columns = [*FETCH_ORDER, *[name for name in GAMES if name != "game_id"]]
    latest_expr = f"max(struct({', '.join(columns)}))"
    grouped = fetches.groupBy("game_id").agg(*named(latest=latest_expr, **aggregates))
    return grouped.select("game_id", "latest.*", *aggregates)


def apply_schedule_revisions(games: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the schedule with each game's latest revision upserted."""
    unrevised = games.join(get_revised_game_ids(revisions), "game_id", "left_anti")
    return unrevised.unionByName(get_latest_fetches(revisions).select(*GAMES))


def get_revised_game_ids(revisions: DataFrame) -> DataFrame:
    """Return the distinct ids of revised games.

    Deduplicating matters as Spark cannot split a skewed key on the right of a semi or anti join.
    """
    return revisions.select("game_id").distinct()


def get_schedule_feeds(revised: bool) -> tuple[str, ...]:
    """Return the names of the feeds that ``load_schedule`` reads."""
    return ("games", "game_revisions") if revised else ("games",)


def load_schedule(
    spark: SparkSession, data_dir: str, revised: bool = False
) -> DataFrame:
    """Load the games of all seasons, applying the latest revisions if ``revised`` is set."""
    games = read_feed(spark, data_dir, "games")
    if not revised:
        return games
    return apply_schedule_revisions(games, read_feed(spark, data_dir, "game_revisions"))
