"""Lossless export and import of feeds as text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaincrew.catalog import job
from chaincrew.settings import SEASONS
from chaincrew.sources.feeds import read_feed, clean_plays
from chaincrew.sources.text_formats import write_landing_feed, read_landing_feed
from chaincrew.sources.workspace import resolve_output_dir

SEASON_TYPES = {
    "regular": ["regular"],
    "postseason": ["postseason"],
    "both": ["regular", "postseason"],
}


def read_plays_json(
    spark: SparkSession, path: str, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Read and clean plays from JSON Lines files partitioned by year."""
    return clean_plays(read_landing_feed(spark, "plays", path, "json", seasons))


def read_games_csv(
    spark: SparkSession,
    path: str,
    seasons: Sequence[int] = SEASONS,
    season_type: str = "both",
) -> DataFrame:
    """Read games from CSV files partitioned by season.

    ``season_type`` must be ``regular``, ``postseason`` or ``both``.
    """
    if season_type not in SEASON_TYPES:
        raise ValueError(f"season_type must be one of {', '.join(SEASON_TYPES)}")
    games = read_landing_feed(spark, "games", path, "csv", seasons)
    return games.filter(col("season_type").isin(SEASON_TYPES[season_type]))


@job
def read_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
) -> DataFrame:
    """Write plays as JSON Lines partitioned by year and read back the given seasons."""
    path = f"{resolve_output_dir(spark, output_dir)}/landed/plays"
    write_landing_feed(read_feed(spark, data_dir, "plays"), "plays", path, "json")
    return read_plays_json(spark, path, seasons)


@job
def read_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
    season_type: str = "both",
) -> DataFrame:
    """Write games as CSV partitioned by season and read back the given seasons and season type."""
    path = f"{resolve_output_dir(spark, output_dir)}/landed/games"
    write_landing_feed(read_feed(spark, data_dir, "games"), "games", path, "csv")
    return read_games_csv(spark, path, seasons, season_type)
