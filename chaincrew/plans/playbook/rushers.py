"""Rusher statistics parsed from the play descriptions."""

import math

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.expressions import named, explode_rows
from chaincrew.functions.plays import is_carry, rusher
from chaincrew.sources.feeds import deduplicate_plays, load_plays


def select_carries(plays: DataFrame) -> DataFrame:
    """Return one row per carry, with ``team`` and ``rusher``, which together identify a player."""
    return plays.filter(is_carry()).select(
        "game_id",
        "play_seq",
        "season",
        *named(team="offense_play"),
        rusher().alias("rusher"),
    )


def compute_returning_carry_share(plays: DataFrame) -> DataFrame:
    """Compute the share of each team's prior-season carries that belongs to returning rushers."""
    player_keys = ["season", "team", "rusher"]
    carry_counts = (
        deduplicate_plays(select_carries(plays), *player_keys)
        .groupBy(*player_keys)
        .count()
    )
    # Emit each count twice: as an active flag in its own season and as prior carries in the next.
    both_seasons = explode_rows(
        {"season": "season", "earlier": "0L", "active": "true"},
        {"season": "season + 1", "earlier": "count", "active": "false"},
    )
    players = (
        carry_counts.select("team", "rusher", both_seasons)
        .groupBy(*player_keys)
        .agg(*named(earlier="sum(earlier)", active="bool_or(active)"))
    )
    teams = players.groupBy("season", "team").agg(
        *named(
            n_rushers="count_if(earlier > 0)",
            n_carries="sum(earlier)",
            n_returning="count_if(earlier > 0 AND active)",
            returning_share="try_divide(sum(if(active, earlier, 0)), sum(earlier))",
            has_carries="bool_or(active)",
        )
    )
    return teams.filter("has_carries AND n_carries > 0").drop("has_carries")


def find_frequent_rushers(
    plays: DataFrame, min_share: float = 0.005, fan_in: int = 1000
) -> DataFrame:
    """Find the players with approximately ``min_share`` or more of a season's carries.

    Each season uses one fixed-size frequent-items sketch, so neither memory nor shuffle size grows
    with the number of players. The count error is under 10% of ``min_share``, so a threshold of
    90% of it gives no false negatives. With more than ``fan_in`` input partitions, partial sketches
    are first merged in batches of that size, so no single task merges all of a season's sketches.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / (0.8 * min_share))
    max_items_tracked = math.ceil(50 / min_share)
    sketch_expr = (
        f"approx_top_k_accumulate(to_json(array(team, rusher)), {max_items_tracked})"
    )
    carries = select_carries(plays)
    sketch_aggs = named(season_carries="count(*)", sketch=sketch_expr)
    if plays.rdd.getNumPartitions() <= fan_in:
        season_sketches = carries.groupBy("season").agg(*sketch_aggs)
    else:
        batched = carries.selectExpr("*", f"spark_partition_id() div {fan_in} AS batch")
        merge_aggs = named(
            season_carries="sum(season_carries)",
            sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
        )
        season_sketches = (
            batched.groupBy("season", "batch")
            .agg(*sketch_aggs)
            .groupBy("season")
            .agg(*merge_aggs)
        )
    candidates = season_sketches.selectExpr(
        "season", "season_carries", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return candidates.filter(f"count >= {threshold} * season_carries").selectExpr(
        "season",
        "from_json(item, 'array<string>')[0] AS team",
        "from_json(item, 'array<string>')[1] AS rusher",
        "count AS est_carries",
        "season_carries",
    )


@job
def returning_rushers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive returning rushing usage from the play descriptions."""
    return compute_returning_carry_share(load_plays(spark, data_dir))


@job
def frequent_rushers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the players with at least 0.5% of a season's carries, using bounded memory."""
    return find_frequent_rushers(load_plays(spark, data_dir))
