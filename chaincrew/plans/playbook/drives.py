"""Drive summaries, nested game records and sketch-based approximate drive counts."""

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.aggregates import lenient_sum
from chaincrew.functions.expressions import named
from chaincrew.functions.plays import is_scrimmage
from chaincrew.operators.ordered import Ordering
from chaincrew.sources.feeds import (
    deduplicate_plays,
    games_within_task_limit,
    load_plays,
)
from chaincrew.sources.tables import Table

NESTED_PLAY_FIELDS = ("play_seq", "offense_play", "play_type", "yards_gained")

# 2 ** 13 registers: at most 8 KB per sketch, with a standard error near 1%.
_SKETCH_BITS = 13


def summarize_drives(plays: DataFrame) -> DataFrame:
    """Aggregate plays to one row per drive.

    Team, field position and result come from the drive's first play, regardless of play type.
    """
    first_play_cols = {
        "season": "season",
        "offense": "offense_play",
        "drive_result": "drive_result",
        "available_yards": "drive_start_yards_to_goal",
        "final_yards": "drive_end_yards_to_goal",
    }
    deduped = deduplicate_plays(
        plays.filter("drive_id IS NOT NULL").withColumn("scrimmage", is_scrimmage()),
        "drive_id",
        "epa",
        "scrimmage",
        *named(**first_play_cols),
    )
    drives = deduped.groupBy("game_id", "drive_id").agg(
        *named(
            opener=f"min(struct(play_seq, {', '.join(first_play_cols)}))",
            n_plays="count(*)",
            n_scrimmage="count_if(scrimmage)",
            epa_tot=lenient_sum("epa"),
        )
    )
    game_ordering = Ordering(["game_id"], ["play_seq"], games_within_task_limit(plays))
    drives = game_ordering.split(drives.selectExpr("* EXCEPT (opener)", "opener.*"))
    return game_ordering.number(drives, "drive_no").selectExpr(
        "game_id",
        "drive_id",
        "season",
        "int(drive_no) AS drive_no",
        "offense",
        "drive_result",
        "available_yards",
        "final_yards",
        "available_yards - final_yards AS drive_yards",
        "int(drive_result = 'TD') AS drive_td",
        "n_plays",
        "n_scrimmage",
        "epa_tot",
    )


def nest_games(plays: DataFrame) -> DataFrame:
    """Build one record per game with a sorted array of drives, each with a sorted array of plays.

    ``collect_set`` deduplicates plays before the shuffle, so a record never holds more than the
    distinct plays of one game.
    """
    drives = plays.groupBy("game_id", "drive_id").agg(
        *named(
            season="min(season)",
            first_seq="min(play_seq)",
            plays=f"sort_array(collect_set(struct({', '.join(NESTED_PLAY_FIELDS)})))",
        )
    )
    sorted_drives = (
        "sort_array(collect_list(struct(first_seq, struct(drive_id, plays) AS drive)))"
    )
    return drives.groupBy("game_id").agg(
        *named(
            season="min(season)",
            n_drives="count(*)",
            n_plays="sum(size(plays))",
            drives=f"{sorted_drives}.drive",
        )
    )


def flatten_games(nested_games: DataFrame) -> DataFrame:
    """Flatten the output of ``nest_games`` back to one row per play."""
    drives = nested_games.selectExpr("game_id", "inline(drives)")
    return drives.selectExpr("game_id", "drive_id", "inline(plays)")


def build_weekly_drive_sketches(plays: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of drive ids for each offense and week."""
    # Sketch updates are slow, so first pre-aggregate plays per drive, which runs with codegen.
    drives = (
        plays.dropna(subset=["offense_play", "drive_id"])
        .groupBy("season", *named(offense="offense_play"), "week", "drive_id")
        .count()
    )
    return drives.groupBy("season", "offense", "week").agg(
        *named(n_rows="sum(count)", sketch=f"hll_sketch_agg(drive_id, {_SKETCH_BITS})")
    )


def estimate_distinct_drives(sketches: DataFrame) -> DataFrame:
    """Estimate distinct drives per week and season to date.

    Each window partition holds only one sketch per week of a season.
    """
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY season, offense ORDER BY week)"
    )
    return sketches.selectExpr(
        "* EXCEPT (sketch)",
        "hll_sketch_estimate(sketch) AS week_drives",
        f"hll_sketch_estimate({cumulative_sketch}) AS drives_to_date",
    )


@job
def drive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll plays up to one row per drive with field position, yards and outcome."""
    return summarize_drives(load_plays(spark, data_dir))


@job
def nest_drives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each game as one nested record, and verify the play count after flattening it."""
    table = Table.named(spark, output_dir, "nested_games")
    stored = table.overwrite(nest_games(load_plays(spark, data_dir))).drop("season")
    n_plays = stored.selectExpr(lenient_sum("n_plays")).first()[0]
    if flatten_games(stored).count() != n_plays:
        raise RuntimeError(
            f"The records at {table.path} do not flatten to {n_plays} plays"
        )
    return stored


@job
def approx_distinct_drives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write compact weekly sketches and use them to estimate each offense's drives to date."""
    sketches = build_weekly_drive_sketches(load_plays(spark, data_dir))
    return estimate_distinct_drives(
        Table.named(spark, output_dir, "drive_sketches").overwrite(sketches)
    )
