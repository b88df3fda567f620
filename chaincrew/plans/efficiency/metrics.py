"""The 37 efficiency metrics, computed over scrimmage plays outside garbage time.

Plays are aggregated to additive totals per game, which roll up to any coarser grain. Rates are
computed last, so a season's rate pools its plays and is never an average of game rates.

Only drive counts and drive yards need the much finer drive grain. They come from a second, narrow
scan, because carrying all totals through that grain would double the shuffle.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chaincrew.catalog import job
from chaincrew.functions.aggregates import lenient_sum, strict_sum
from chaincrew.functions.expressions import named, explode_rows
from chaincrew.functions.plays import GARBAGE_TIME_MARGINS, is_scrimmage
from chaincrew.plans.efficiency.features import add_play_features
from chaincrew.plans.efficiency.kicking import aggregate_kicks
from chaincrew.sources.feeds import load_plays

GAME_KEYS = ("game_id", "offense", "defense", "season", "week")
SEASON_KEYS = ("season", "side", "team")

_NON_GARBAGE_FILTER = "garbage = 0"

# Expressions summed over non-garbage plays, ignoring nulls.
_LENIENT_TOTALS = {
    "plays": "1",
    "passes": "pass",
    "rushes": "rush",
    "successes": "success",
    "pass_successes": "success_pass",
    "rush_successes": "success_rush",
    "touchdowns": "td_play",
    "flags": "penalty_flag",
    "all_epa": "epa",
}

# Null-propagating sums: a single null input makes the group's total unknown.
_STRICT_TOTALS = {
    "secondary_havoc": "intercep + pbreak",
    "front_havoc": "bigint(tfl) + fumb",
    "turnovers": "turnover",
    "conversions": "first_down",
    "gain": "yards_gained",
}

# Values whose mean is reported; each is carried as a sum and a count.
_MEANS = {
    "rush_epa": "epa_rush",
    "pass_epa": "epa_pass",
    "success_epa": "if(success = 1, epa, NULL)",
    "positive_epa": "if(epa > 0, epa, NULL)",
    "to_go": "distance",
}

_ADDITIVE_COLUMNS = (
    *_LENIENT_TOTALS,
    *_MEANS,
    *[f"{name}_count" for name in _MEANS],
    "garbage_plays",
)

_NON_GARBAGE_VALUES = {
    name: f"if({_NON_GARBAGE_FILTER}, {value}, NULL)"
    for name, value in (_LENIENT_TOTALS | _MEANS).items()
}
_PLAY_AGGREGATES = {
    **{name: f"sum({value})" for name, value in _NON_GARBAGE_VALUES.items()},
    **{
        name: strict_sum(value, _NON_GARBAGE_FILTER)
        for name, value in _STRICT_TOTALS.items()
    },
    **{f"{name}_count": f"count({_NON_GARBAGE_VALUES[name]})" for name in _MEANS},
    "garbage_plays": "sum(garbage)",
}

METRICS = {
    "n": "plays",
    "epa_tot": "all_epa",
    "epapp": "all_epa / plays",
    "epa_rush_tot": "rush_epa",
    "epa_pass_tot": "pass_epa",
    "epapp_rush": "try_divide(rush_epa, rush_epa_count)",
    "epapp_pass": "try_divide(pass_epa, pass_epa_count)",
    "explosiveness": "try_divide(success_epa, success_epa_count)",
    "success": "successes",
    "sr": "successes / plays",
    "success_pass": "pass_successes",
    "n_pass": "passes",
    "sr_pass": "try_divide(pass_successes, passes)",
    "success_rush": "rush_successes",
    "n_rush": "rushes",
    "sr_rush": "try_divide(rush_successes, rushes)",
    "db_havoc": "try_divide(secondary_havoc, passes)",
    "f7_havoc": "try_divide(front_havoc, rushes)",
    "havoc": "(secondary_havoc + front_havoc) / plays",
    "havoc_tot": "secondary_havoc + front_havoc",
    "n_drive": "drives",
    "tds": "touchdowns",
    "td_rate": "touchdowns / drives",
    "to_rate": "turnovers / drives",
    "first_downs": "conversions",
    "first_down_rate": "conversions / plays",
    "yards": "gain",
    "ypp": "gain / plays",
    "avg_distance": "try_divide(to_go, to_go_count)",
    "available_yards": "field_ahead",
    "drive_yards": "field_covered",
    "available_yard_perc": "try_divide(field_covered, field_ahead)",
    "penalty": "flags",
    "penalty_rate": "flags / plays",
    "garbage_rate": "garbage_plays / (plays + garbage_plays)",
    "n_garbage": "garbage_plays",
    "exp_epa_tot": "try_divide(positive_epa, positive_epa_count)",
}


class PlayTotals(NamedTuple):
    """Totals per game and offense, and the first non-garbage scrimmage play of each drive."""

    games: DataFrame
    drives: DataFrame


def aggregate_plays(
    plays: DataFrame,
    garbage_margins: Mapping[int, int] = GARBAGE_TIME_MARGINS,
    per_game: bool = True,
    extra_keys: Sequence[str] = (),
    all_plays: bool = False,
) -> PlayTotals:
    """Aggregate plays into the intermediate totals that the metrics are computed from.

    ``per_game=False`` saves a shuffle of drives, but only ``compute_season_metrics`` can use the
    result. ``extra_keys`` are additional grouping columns, such as the source file.
    With ``all_plays``, the scan that produces ``games`` also computes the ``aggregate_kicks``
    totals and ``n_rows``, the number of plays of any type.
    """
    scrimmage_plays = add_play_features(plays.filter(is_scrimmage()), garbage_margins)
    team_plays = scrimmage_plays.withColumnsRenamed(
        {"offense_play": "offense", "defense_play": "defense"}
    )
    if all_plays:
        # A null flag excludes non-scrimmage plays from both the garbage and non-garbage totals.
        garbage_flag = expr("if(scrimmage = 1, garbage, NULL)")
        flagged = add_play_features(plays, garbage_margins).withColumn(
            "garbage", garbage_flag
        )
        agg_exprs = named(**_PLAY_AGGREGATES, n_rows="count(*)")
        games = aggregate_kicks(
            flagged, ["season", "week", *extra_keys], others=agg_exprs
        )
    else:
        games = team_plays.groupBy(*GAME_KEYS, *extra_keys).agg(
            *named(**_PLAY_AGGREGATES)
        )
    yard_line_renames = {
        f"drive_{endpoint}_yards_to_goal": f"{endpoint}_yards"
        for endpoint in ("start", "end")
    }
    drive_plays = team_plays.filter(_NON_GARBAGE_FILTER).withColumnsRenamed(
        yard_line_renames
    )
    drives = (
        _get_first_play_per_drive(drive_plays, [*GAME_KEYS, *extra_keys], "play_seq")
        if per_game
        else drive_plays
    )
    return PlayTotals(games, drives)


def select_scrimmage_totals(
    totals: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Select the scrimmage rows and columns from totals aggregated over all plays."""
    return totals.filter("plays > 0 OR garbage_plays > 0").select(
        *GAME_KEYS, *extra_keys, *_PLAY_AGGREGATES
    )


def merge_partial_totals(totals: PlayTotals) -> PlayTotals:
    """Deduplicate drives that span several partial aggregates, for ``compute_game_metrics``."""
    return PlayTotals(
        totals.games, _get_first_play_per_drive(totals.drives, GAME_KEYS, "play_seq")
    )


def compute_game_metrics(totals: PlayTotals) -> DataFrame:
    """Compute the metrics per game and offense."""
    return _compute_metrics(totals.games, totals.drives, GAME_KEYS)


def compute_season_metrics(
    totals: PlayTotals, sides: Sequence[str] = ("offense", "defense")
) -> DataFrame:
    """Compute the metrics per team, season and side (offense or defense)."""
    explode_sides = explode_rows(
        *[{"side": f"'{side}'", "team": side} for side in sides]
    )
    # Rows sharing a drive id, including a null id, form one drive that starts at the earliest row.
    # Game and play are packed into one number because ordering by a struct would force a sort.
    order_expr = f"cast(game_id AS decimal(19)) * {10**19} + play_seq AS began"
    drives = totals.drives.selectExpr("*", order_expr).select("*", explode_sides)
    season_drives = _get_first_play_per_drive(drives, SEASON_KEYS, "began")
    return _compute_metrics(
        totals.games.select("*", explode_sides), season_drives, SEASON_KEYS
    )


def load_season_metrics(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Load the play feed and compute its season metrics."""
    return compute_season_metrics(
        aggregate_plays(load_plays(spark, data_dir, seasons), per_game=False)
    )


def _get_first_play_per_drive(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    first_value_exprs = {
        name: f"min_by({name}, {order_col})" for name in ("start_yards", "end_yards")
    }
    return df.groupBy(*keys, "drive_id").agg(
        *named(**{order_col: f"min({order_col})"}, **first_value_exprs)
    )


def _compute_metrics(
    games: DataFrame, drives: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the metrics grouped by ``keys``, dropping groups with only garbage-time plays."""
    play_totals = games.groupBy(*keys).agg(
        *named(
            **{name: lenient_sum(name) for name in _ADDITIVE_COLUMNS},
            **{name: f"bigint(nanvl(sum({name}), NULL))" for name in _STRICT_TOTALS},
        )
    )
    # A struct join key is null-safe and lets Spark prune the join if no drive metric is selected.
    join_key = named(group=f"struct({', '.join(keys)})")
    drive_totals = drives.groupBy(*join_key).agg(
        *named(
            drives="count(*)",
            field_ahead=lenient_sum("start_yards"),
            field_covered=lenient_sum("bigint(start_yards) - end_yards"),
        )
    )
    joined = (
        play_totals.filter("plays > 0")
        .select("*", *join_key)
        .join(drive_totals, "group", "left")
    )
    return joined.select(*keys, *named(**METRICS))


@job
def game_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 37 efficiency metrics per game and offense, excluding garbage time."""
    return compute_game_metrics(aggregate_plays(load_plays(spark, data_dir)))


@job
def season_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 37 efficiency metrics per season for each team's offense and defense."""
    return load_season_metrics(spark, data_dir)
