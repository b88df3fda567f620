"""Team ratings based only on game results: Elo and opponent-adjusted scoring margin."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from chaincrew.catalog import job
from chaincrew.functions.expressions import named
from chaincrew.operators.linear_systems import solve_systems
from chaincrew.plans.schedule.games import WEEK_ORDINAL, build_countable_results
from chaincrew.sources.feeds import read_feed
from chaincrew.sources.workspace import materialize

INITIAL_ELO = 1500
ELO_K_FACTOR = 32
ELO_SCALE = 400

# Regularize with this many tied games against an average team, so the solution is unique.
PRIOR_GAMES = 2


def compute_elo_history(games: DataFrame, k_factor: float = ELO_K_FACTOR) -> DataFrame:
    """Compute each team's Elo rating before and after every week in which it plays.

    Each week depends on the previous one, so there is one iteration per week with games. An
    iteration updates all seasons and teams at once, so the iteration count depends on the
    calendar rather than on data volume.
    """
    indexed_games = games.selectExpr("*", f"{WEEK_ORDINAL} AS slate")
    calendar = (
        build_countable_results(indexed_games)
        .select("season", "slate", "week")
        .distinct()
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY season ORDER BY slate) AS turn"
        )
    )
    matchups = (
        build_countable_results(indexed_games)
        .join(broadcast(calendar), ["season", "slate"])
        .groupBy("turn", "season", "team", "opp")
        .agg(*named(n_games="count(*)", earned="sum(outcome)"))
    )
    # Sort by `turn` before writing so each iteration can skip the other iterations' row groups.
    matchups = materialize(
        matchups.orderBy("turn", "season", "team", "opp"), "meetings"
    )
    n_iterations = matchups.selectExpr("coalesce(max(turn), 1)").first()[0]

    ratings = matchups.limit(0).selectExpr("season", "team", "0D AS rating")
    history = []
    for iteration in range(1, n_iterations + 1):
        updated = materialize(
            _update_weekly_elo(
                ratings, matchups.filter(f"turn = {iteration}"), k_factor
            ),
            "elo",
        )
        history.append(
            updated.filter("n_games > 0").selectExpr("*", f"{iteration} AS turn")
        )
        ratings = updated.selectExpr("season", "team", "rating_after AS rating")
    return (
        reduce(DataFrame.union, history)
        .join(broadcast(calendar), ["season", "turn"])
        .selectExpr(
            "season",
            "if(slate = week, 'regular', 'post') AS phase",
            "week",
            "team",
            "n_games",
            "rating_before",
            "rating_after",
        )
    )


def _update_weekly_elo(
    ratings: DataFrame, matchups: DataFrame, k_factor: float
) -> DataFrame:
    """Return the ratings before and after one week for every team already rated or playing."""
    for role in ("team", "opp"):
        role_ratings = ratings.toDF("season", role, f"{role}_rating")
        matchups = matchups.join(role_ratings, ["season", role], "left")
    rating_diff_expr = (
        f"coalesce(opp_rating, {INITIAL_ELO}) - coalesce(team_rating, {INITIAL_ELO})"
    )
    residual_expr = f"earned - n_games / (1 + pow(10, ({rating_diff_expr}) / {ELO_SCALE})) AS surprise"
    residuals = matchups.selectExpr("season", "team", "n_games", residual_expr)
    rating_before_expr = f"coalesce(max(rating), {INITIAL_ELO})"
    return (
        residuals.unionByName(ratings, allowMissingColumns=True)
        .groupBy("season", "team")
        .agg(
            *named(
                n_games="sum(n_games)",
                rating_before=rating_before_expr,
                rating_after=f"{rating_before_expr} + coalesce({k_factor} * sum(surprise) / sum(n_games), 0)",
            )
        )
    )


def compute_margin_ratings(games: DataFrame) -> DataFrame:
    """Solve for ratings in points, each the team's mean of game margin plus opponent rating."""
    matchups = build_countable_results(games).groupBy(
        "season", *named(node="team", neighbor="opp")
    )
    matchups = matchups.agg(*named(met="count(*)", margin="sum(result)"))
    teams = matchups.groupBy("season", "node").agg(
        *named(
            n_games="sum(met)",
            margin="sum(margin)",
            diagonal=f"sum(met) + {PRIOR_GAMES}",
            target="sum(margin)",
        )
    )
    solved = solve_systems(
        teams, matchups.selectExpr("*", "-met AS weight"), ["season"]
    )
    # Derive the sum of opponent ratings from the team's own equation to avoid another join.
    opp_rating_sum_expr = f"solution * (n_games + {PRIOR_GAMES}) - margin"
    return solved.select(
        "season",
        *named(
            team="node",
            n_games="n_games",
            mean_margin="margin / n_games",
            rating="solution",
            schedule_strength=f"({opp_rating_sum_expr}) / n_games",
        ),
    )


@job
def elo_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly Elo ratings for each season, covering teams in all divisions."""
    return compute_elo_history(read_feed(spark, data_dir, "games"))


@job
def margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams in points by their opponent-adjusted scoring margin."""
    return compute_margin_ratings(read_feed(spark, data_dir, "games"))
