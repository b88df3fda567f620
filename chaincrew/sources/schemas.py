"""Declared schemas for all feeds, with columns in source order."""

from collections.abc import Mapping

GAMES = {
    "game_id": "bigint",
    "season": "int",
    "week": "int",
    "season_type": "string",
    "start_date": "string",
    "neutral_site": "boolean",
    "conference_game": "boolean",
    "venue_id": "bigint",
    "venue": "string",
    "home_id": "bigint",
    "home_team": "string",
    "home_conference": "string",
    "home_points": "int",
    "home_pregame_elo": "int",
    "home_postgame_elo": "int",
    "away_id": "bigint",
    "away_team": "string",
    "away_conference": "string",
    "away_points": "int",
    "away_pregame_elo": "int",
    "away_postgame_elo": "int",
    "highlights": "string",
    "notes": "string",
}

GAME_REVISIONS = {"revision_id": "bigint", "fetched_at": "timestamp_ntz", **GAMES}

BETTING_LINES = {
    "line_seq": "bigint",
    "game_id": "bigint",
    "season": "int",
    "week": "int",
    "season_type": "string",
    "start_date": "string",
    "home_team": "string",
    "home_conference": "string",
    "home_score": "int",
    "away_team": "string",
    "away_conference": "string",
    "away_score": "int",
    "provider": "string",
    "spread": "string",
    "formatted_spread": "string",
    "over_under": "string",
    "quoted_at": "timestamp_ntz",
}

PLAYS = {
    "game_id": "bigint",
    "play_seq": "bigint",
    "drive_id": "bigint",
    "year": "int",
    "week": "int",
    "offense_play": "string",
    "defense_play": "string",
    "period": "int",
    "down": "int",
    "distance": "int",
    "yards_to_goal": "int",
    "yards_gained": "int",
    "score_diff": "int",
    "play_type": "string",
    "play_text": "string",
    "rush": "int",
    "pass": "int",
    "punt": "int",
    "kickoff_play": "int",
    "fumble_vec": "int",
    "firstd_by_yards": "int",
    "td_play": "int",
    "turnover": "int",
    "penalty_flag": "int",
    "epa": "double",
    "fg_make_prob": "double",
    "sharp_rerun": "double",
    "drive_start_yards_to_goal": "int",
    "drive_end_yards_to_goal": "int",
    "drive_result": "string",
    "played_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}

TEAMS = {"team": "string", "team_id": "bigint", "division": "string"}

TEAM_ALIASES = {"alias": "string", "canonical": "string"}

RETURNING_USAGE = {
    "season": "int",
    "team": "string",
    "conference": "string",
    "returning_epa": "double",
    "total_usage": "double",
    "passing_usage": "double",
    "receiving_usage": "double",
    "rushing_usage": "double",
}

TEAM_TALENT = {"year": "int", "school": "string", "talent": "double"}

RATING_PAGES = {
    "page_id": "bigint",
    "season": "int",
    "kind": "string",
    "html": "string",
}

# The twelve metric columns on game-rating and game-split pages, in left-to-right order.
RATING_COLUMNS = (
    "game_rating",
    "game_rating_percentile",
    "game_rating_rank",
    "offense_rating",
    "offense_rating_percentile",
    "offense_rating_rank",
    "defense_rating",
    "defense_rating_percentile",
    "defense_rating_rank",
    "special_teams_rating",
    "special_teams_rating_percentile",
    "special_teams_rating_rank",
)
SPLIT_COLUMNS = (
    "offensive_drive_efficiency",
    "defensive_drive_efficiency",
    "net_drive_efficiency",
    "offense_points_per_drive",
    "defense_points_per_drive",
    "net_points_per_drive",
    "offensive_available_yards_percentage",
    "defensive_available_yards_percentage",
    "net_available_yards_percentage",
    "offensive_yards_per_play",
    "defensive_yards_per_play",
    "net_yards_per_play",
)

RATING_HISTORY = {
    "game_id": "bigint",
    "week": "double",
    "team": "string",
    "opp": "string",
    "season": "int",
    "result": "string",
    "final_score": "string",
    "non_garbage_score": "string",
    **dict.fromkeys(RATING_COLUMNS, "double"),
    "non_garbage_final_score": "double",
    **dict.fromkeys(SPLIT_COLUMNS, "double"),
    "edition": "string",
}

PLAY_CLOCK = {
    "game_id": "bigint",
    "play_seq": "bigint",
    "seconds_left": "int",
    "offense_timeouts": "int",
    "defense_timeouts": "int",
}

PUNT_DETAILS = {
    "game_id": "bigint",
    "play_seq": "bigint",
    "gross_yards": "int",
    "return_yards": "int",
    "touchback": "boolean",
}

FEEDS = {
    "games": GAMES,
    "game_revisions": GAME_REVISIONS,
    "betting_lines": BETTING_LINES,
    "plays": PLAYS,
    "teams": TEAMS,
    "team_aliases": TEAM_ALIASES,
    "returning_usage": RETURNING_USAGE,
    "team_talent": TEAM_TALENT,
    "rating_pages": RATING_PAGES,
    "rating_history": RATING_HISTORY,
    "play_clock": PLAY_CLOCK,
    "punt_details": PUNT_DETAILS,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def get_season_column(feed: str) -> str:
    """Return the name of the feed's season column."""
    return "year" if "year" in FEEDS[feed] else "season"
