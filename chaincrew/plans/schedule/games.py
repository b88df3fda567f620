"""Base schedule transformations used by most other jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.expressions import named, explode_rows
from chaincrew.sources.feeds import read_feed

TOP_DIVISION = "FBS"

# Numeric sort key for a season's weeks: all regular-season weeks, then the postseason weeks.
WEEK_ORDINAL = "if(season_type = 'regular', 0, shiftleft(1L, 32)) + week"


def select_fbs_teams(teams: DataFrame, alias: str = "team") -> DataFrame:
    """Return the FBS teams as a single column named ``alias``."""
    return teams.filter(f"division = '{TOP_DIVISION}'").selectExpr(f"team AS {alias}")


def filter_fbs_rows(
    df: DataFrame, teams: DataFrame, team_cols: Iterable[str]
) -> DataFrame:
    """Keep the rows where every column in ``team_cols`` holds an FBS team."""
    for name in team_cols:
        df = df.join(select_fbs_teams(teams, name), name, "left_semi")
    return df


def flag_non_fbs_teams(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``fcs_h`` and ``fcs_a``: 1 if that side is not FBS or is missing from ``teams``."""
    flagged = games
    for side in ("home", "away"):
        fbs_teams = select_fbs_teams(teams, f"{side}_team").selectExpr(
            "*", f"0 AS {side}_flag"
        )
        flagged = flagged.join(fbs_teams, f"{side}_team", "left")
    flags = named(fcs_h="coalesce(home_flag, 1)", fcs_a="coalesce(away_flag, 1)")
    return flagged.select(*games.columns, *flags)


def filter_games_with_fbs_team(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Keep the games with at least one FBS team."""
    return (
        flag_non_fbs_teams(games, teams)
        .filter("fcs_h = 0 OR fcs_a = 0")
        .drop("fcs_h", "fcs_a")
    )


def filter_scored_games(games: DataFrame) -> DataFrame:
    """Keep the games that have both scores."""
    return games.filter("home_points IS NOT NULL AND away_points IS NOT NULL")


def explode_by_team(games: DataFrame) -> DataFrame:
    """Explode each game into one row per team, adding ``side``, ``team`` and ``opp``."""
    return games.select(
        "*",
        explode_rows(
            {"side": "'home'", "team": "home_team", "opp": "away_team"},
            {"side": "'away'", "team": "away_team", "opp": "home_team"},
        ),
    )


def build_team_results(games: DataFrame) -> DataFrame:
    """Explode games by team and add ``points``, margin ``result`` and ``outcome`` (1, 0.5 or 0)."""
    team_games = explode_by_team(games).select(
        "*",
        *named(
            points="if(side = 'home', home_points, away_points)",
            result="if(side = 'home', 1, -1) * (home_points - away_points)",
        ),
    )
    return team_games.selectExpr("*", "(sign(result) + 1) / 2 AS outcome")


def build_countable_results(games: DataFrame) -> DataFrame:
    """Build team results for games that count toward a record: scored, between different teams."""
    return build_team_results(
        filter_scored_games(games).filter("home_team <> away_team")
    )


@job
def classify_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every game by type and site and flag its non-FBS teams."""
    games = flag_non_fbs_teams(
        read_feed(spark, data_dir, "games"), read_feed(spark, data_dir, "teams")
    )
    labels = named(
        game_type="if(season_type = 'regular', 'REG', 'BOWL')",
        location="CASE neutral_site WHEN true THEN 'Neutral' WHEN false THEN 'Home' END",
        result="home_points - away_points",
    )
    return games.select("game_id", "season", *labels, "fcs_h", "fcs_a")


@job
def team_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game and team, with that team's margin and outcome."""
    team_games = build_team_results(read_feed(spark, data_dir, "games"))
    return team_games.select(
        "game_id", "side", "season", "week", "team", "opp", "result", "outcome"
    )
