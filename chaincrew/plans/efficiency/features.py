"""Play-level features used to compute the efficiency metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from chaincrew.catalog import job
from chaincrew.functions.expressions import named
from chaincrew.functions.plays import (
    GARBAGE_TIME_MARGINS,
    is_garbage_time,
    is_scrimmage,
    is_success,
)
from chaincrew.sources.feeds import load_plays

_PLAY_FLAGS = ("scrimmage", "garbage", "success")

# These expressions propagate nulls so that downstream aggregates can detect incomplete input.
_DERIVED_COLUMNS = {
    "success_pass": "if(pass = 1, success, NULL)",
    "success_rush": "if(rush = 1, success, NULL)",
    "epa_pass": "if(pass = 1, epa, NULL)",
    "epa_rush": "if(rush = 1, epa, NULL)",
    "tfl": "int(yards_gained < 0)",
    "fumb": "fumble_vec",
    "intercep": "int(contains(play_type, 'Inte'))",
    "pbreak": "int(contains(play_text, 'broke'))",
    "first_down": "firstd_by_yards",
}


def add_play_features(
    plays: DataFrame, garbage_margins: Mapping[int, int] = GARBAGE_TIME_MARGINS
) -> DataFrame:
    """Add the flags for scrimmage, garbage time, success and the four kinds of havoc."""
    flagged = plays.withColumns(
        {
            "scrimmage": coalesce(is_scrimmage().cast("int"), lit(0)),
            "garbage": is_garbage_time(garbage_margins).cast("int"),
            "success": is_success().cast("int"),
        }
    )
    return flagged.select("*", *named(**_DERIVED_COLUMNS))


def split_by_garbage_time(plays: DataFrame) -> DataFrame:
    """Aggregate scrimmage plays per game and offense, split into garbage and competitive time."""
    scrimmage_plays = plays.filter(is_scrimmage()).withColumn(
        "garbage", is_garbage_time()
    )
    return scrimmage_plays.groupBy("game_id", *named(offense="offense_play")).agg(
        *named(
            n_plays="count(*)",
            n_garbage="count_if(garbage)",
            garbage_rate="count_if(garbage) / count(*)",
            first_garbage_seq="min(play_seq) FILTER (WHERE garbage)",
            epapp_garbage="avg(epa) FILTER (WHERE garbage)",
            epapp_competitive="avg(epa) FILTER (WHERE NOT garbage)",
        )
    )


@job
def play_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every play for scrimmage, garbage time, success and havoc."""
    plays = add_play_features(load_plays(spark, data_dir))
    return plays.select(
        "game_id", "play_seq", "season", *_PLAY_FLAGS, *_DERIVED_COLUMNS
    )


@job
def garbage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each offense's garbage-time share per game and its EPA in and out of garbage time."""
    return split_by_garbage_time(load_plays(spark, data_dir))
