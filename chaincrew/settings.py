"""Defaults shared by several jobs. Every job that uses one also accepts it as a parameter."""

from dataclasses import dataclass, field

from chaincrew.functions.clock import LOCAL_OFFSET_HOURS

SEASONS = tuple(range(2014, 2023))
LATEST_SEASON = SEASONS[-1]

# Ridge penalty for the opponent adjustment; retune it with the ridge_penalty_tuning job.
RIDGE_PENALTY = 0.153

# Minimum plays in a season for a team's rates to be compared with other teams'.
MIN_SEASON_PLAYS = 50


def _option(default: int, help_text: str):
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class ProductOptions:
    """Options that override how data products are built. Each is also a command-line flag."""

    revised: bool = _option(False, "use the schedule as corrected by game_revisions")
    own_kick_scores: bool = _option(
        False, "score punts and fill kick chances with our own models"
    )
    offset_hours: int = _option(LOCAL_OFFSET_HOURS, "local time minus UTC")
    null_if_ungraded: bool = _option(
        False, "leave a bet that cannot be graded null, not a push"
    )
    swap_special_teams: bool = _option(
        False, "put the opponent's kicks in the _def columns"
    )
    average_game_id: bool = _option(
        False, "give week-0 rows the mean game id of last season"
    )


DEFAULT_OPTIONS = ProductOptions()
