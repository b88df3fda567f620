"""Column expressions that classify plays and their outcomes in the play-by-play feed."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Maximum score margin still considered competitive, by period. Overtime is never garbage time.
GARBAGE_TIME_MARGINS = {1: 43, 2: 37, 3: 27, 4: 22}

# Fraction of the yards to go that a gain must exceed on early downs. Later downs must convert.
SUCCESS_THRESHOLDS = {1: 0.5, 2: 0.7}

_CARRY_PHRASE = " runs for "


def is_scrimmage() -> Column:
    """Flag non-kickoff plays that are a rush or a pass, but not both. Null flags can yield null."""
    return expr("kickoff_play <> 1 AND bigint(rush) + pass = 1")


def is_garbage_time(max_margins: Mapping[int, int] = GARBAGE_TIME_MARGINS) -> Column:
    """Flag plays where the score margin exceeds the period's limit. False if either is null."""
    cases = " ".join(
        f"WHEN {period:d} THEN {margin:d}" for period, margin in max_margins.items()
    )
    return expr(f"coalesce(abs(bigint(score_diff)) > CASE period {cases} END, false)")


def is_success(thresholds: Mapping[int, float] = SUCCESS_THRESHOLDS) -> Column:
    """Flag plays that gain enough yards for the down and distance. False if any input is null."""
    early_downs = " ".join(
        f"WHEN down = {down:d} THEN yards_gained > double({threshold}) * distance"
        for down, threshold in thresholds.items()
    )
    late_downs = "WHEN down IN (3, 4) THEN yards_gained >= distance"
    return expr(f"coalesce(CASE {early_downs} {late_downs} END, false)")


def is_field_goal() -> Column:
    """Flag field-goal attempts, whether made, missed or blocked."""
    return expr("contains(play_type, 'Field Goal')")


def is_kick() -> Column:
    """Flag punts and field-goal attempts."""
    return expr("punt = 1") | is_field_goal()


def field_goal_made() -> Column:
    """Return 1 if a field-goal attempt was made and 0 otherwise."""
    return expr("int(contains(play_type, 'Good'))")


def is_carry() -> Column:
    """Flag rushes that have a non-null offense and name the ball carrier in the play text."""
    return expr(
        f"rush = 1 AND offense_play IS NOT NULL AND contains(play_text, '{_CARRY_PHRASE}')"
    )


def rusher() -> Column:
    """Extract the ball carrier's name from the play text of a carry."""
    return expr(f"substring_index(play_text, '{_CARRY_PHRASE}', 1)")


def fourth_down_decision() -> Column:
    """Classify the play as ``punt``, ``kick`` or ``go``. Null for timeouts and penalties."""
    return (
        when(expr("punt = 1"), "punt")
        .when(is_field_goal(), "kick")
        .when(expr("rush = 1 OR pass = 1"), "go")
    )


def is_late_arriving() -> Column:
    """Flag rows loaded more than an hour after the play. Null if the play has no timestamp."""
    return expr("loaded_at - played_at > INTERVAL '1' HOUR")
