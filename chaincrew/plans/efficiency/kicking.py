"""Special teams metrics for punts and field goals, including garbage-time plays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from chaincrew.catalog import job
from chaincrew.functions.aggregates import lenient_sum, strict_sum
from chaincrew.functions.expressions import named, explode_rows
from chaincrew.functions.plays import is_field_goal, is_kick, field_goal_made
from chaincrew.sources.feeds import load_plays

KICKING_KEYS = ("game_id", "offense", "defense")

_KICK_AGGREGATES = {
    "n_punts": "count_if(punted)",
    "sharp_rerun_tot": lenient_sum("punt_score"),
    "epa_punts": lenient_sum("punt_epa"),
    "n_fg_att": "count(made)",
    "n_fg_make": lenient_sum("made"),
    "exp_fg_make": strict_sum("fg_make_prob", "made IS NOT NULL"),
}


def select_kicks(
    plays: DataFrame,
    passthrough_cols: Sequence[str] = ("season",),
    all_plays: bool = False,
) -> DataFrame:
    """Select punts and field-goal attempts. Columns that do not apply to the kick type are null.

    With ``all_plays``, non-kick plays are retained but count as neither punts nor field goals.
    """
    return (plays if all_plays else plays.filter(is_kick())).select(
        "game_id",
        *passthrough_cols,
        "fg_make_prob",
        when(is_field_goal(), field_goal_made()).alias("made"),
        *named(
            offense="offense_play",
            defense="defense_play",
            punted="punt = 1",
            punt_score="if(punt = 1, sharp_rerun, NULL)",
            punt_epa="if(punt = 1, epa, NULL)",
        ),
    )


def aggregate_kicks(
    plays: DataFrame, extra_keys: Sequence[str] = (), others: Sequence[Column] = ()
) -> DataFrame:
    """Compute additive kick totals grouped by game, kicking team and ``extra_keys``.

    ``others`` are additional aggregates over all plays, computed in the same scan. When they are
    given, teams without kicks also get a row.
    """
    passthrough_cols = (
        plays.drop("game_id", "fg_make_prob").columns if others else extra_keys
    )
    df = select_kicks(plays, passthrough_cols, all_plays=bool(others))
    return df.groupBy(*KICKING_KEYS, *extra_keys).agg(
        *named(**_KICK_AGGREGATES), *others
    )


def select_kicking_totals(
    totals: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Select the kicking rows and columns from totals aggregated over all plays."""
    return totals.filter("n_punts > 0 OR n_fg_att > 0").select(
        *KICKING_KEYS, *extra_keys, *_KICK_AGGREGATES
    )


def compute_game_kicking(plays: DataFrame) -> DataFrame:
    """Compute punt and field-goal totals per game and kicking team in a single aggregation.

    Totals are never null. Expected makes are 0 if any attempt lacks a probability.
    """
    return aggregate_kicks(plays).fillna(0, ["exp_fg_make"])


def merge_kick_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into the same result as ``compute_game_kicking``."""
    sum_exprs = named(**{name: f"sum({name})" for name in _KICK_AGGREGATES})
    return totals.groupBy(*KICKING_KEYS).agg(*sum_exprs).fillna(0, ["exp_fg_make"])


def compute_season_kicking(plays: DataFrame) -> DataFrame:
    """Aggregate each team's own kicks and its opponents' kicks per season."""
    explode_sides = explode_rows(
        {"team": "offense", "side": "'own'"}, {"team": "defense", "side": "'against'"}
    )
    return (
        select_kicks(plays)
        .select("*", explode_sides)
        .filter("team IS NOT NULL")
        .groupBy("season", "team", "side")
        .agg(
            *named(
                n_punts="count_if(punted)",
                mean_punt_score="avg(punt_score)",
                mean_punt_epa="avg(punt_epa)",
                n_fg_att="count(made)",
                n_fg_make=lenient_sum("made"),
                makes_over_expected=lenient_sum("made - fg_make_prob"),
            )
        )
    )


def compute_calibration_bins(plays: DataFrame) -> DataFrame:
    """Compare predicted and actual make rates per season in ten equal-width probability bins."""
    attempts = select_kicks(plays).filter(
        "made IS NOT NULL AND fg_make_prob BETWEEN 0 AND 1"
    )
    return attempts.groupBy(
        "season", *named(band="least(int(fg_make_prob * 10), 9)")
    ).agg(
        *named(
            n_attempts="count(*)",
            n_made="sum(made)",
            mean_prob="avg(fg_make_prob)",
            make_rate="avg(made)",
            brier="avg(pow(fg_make_prob - made, 2))",
        )
    )


@job
def special_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize punts and field goals per game and kicking team."""
    return compute_game_kicking(load_plays(spark, data_dir))


@job
def season_special_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize punting and kicking per season for each team and its opponents."""
    return compute_season_kicking(load_plays(spark, data_dir))


@job
def field_goal_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the calibration of the feed's field-goal probabilities against actual outcomes."""
    return compute_calibration_bins(load_plays(spark, data_dir))
