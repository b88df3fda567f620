"""Graph analysis of each season's games: PageRank, connected components and shortest paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from chaincrew.catalog import job
from chaincrew.functions.expressions import named
from chaincrew.operators.graphs import connected_components, page_rank, shortest_paths
from chaincrew.plans.schedule.games import build_countable_results
from chaincrew.sources.feeds import read_feed

DAMPING = 0.85


def compute_pagerank(games: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank per season, with an edge from loser to winner for each decided game."""
    results = build_countable_results(games)
    loss_edges = results.filter("result < 0").selectExpr(
        "season", "team AS source", "opp AS target"
    )
    ranked = page_rank(_count_wins_and_losses(results), loss_edges, ["season"], damping)
    return ranked.withColumnRenamed("node", "team")


def compute_weekly_components(games: DataFrame) -> DataFrame:
    """Compute connected components of the regular-season graph as of each week with games."""
    regular_results = build_countable_results(
        games.filter("season_type = 'regular'")
    ).filter("team < opp")
    season_weeks = regular_results.groupBy("season").agg(
        *named(weeks="collect_set(week)")
    )
    first_matchups = regular_results.groupBy(
        "season", *named(source="team", target="opp")
    ).agg(*named(since="min(week)"))
    edges = first_matchups.join(broadcast(season_weeks), "season").selectExpr(
        "*", "explode(weeks) AS week"
    )
    components = connected_components(edges.filter("week >= since"), ["season", "week"])
    return components.withColumnRenamed("node", "team")


def find_shortest_win_paths(games: DataFrame) -> DataFrame:
    """Find the shortest win path, if any, from the season's wins leader to each team."""
    results = build_countable_results(games)
    teams = _count_wins_and_losses(results)
    leaders = teams.groupBy("season").agg(
        *named(leader="min(struct(-wins, node)).node")
    )
    win_edges = results.filter("result > 0").selectExpr(
        "season", "team AS source", "opp AS target"
    )
    paths = shortest_paths(
        win_edges, leaders.selectExpr("season", "leader AS node"), ["season"]
    )
    return (
        teams.join(broadcast(leaders), "season")
        .join(paths, ["season", "node"], "left")
        .selectExpr("season", "node AS team", "leader", "hops", "via")
    )


def _count_wins_and_losses(results: DataFrame) -> DataFrame:
    by_team = results.groupBy("season", *named(node="team"))
    return by_team.agg(
        *named(wins="count_if(result > 0)", losses="count_if(result < 0)")
    )


@job
def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's teams by PageRank on the loser-to-winner graph."""
    return compute_pagerank(read_feed(spark, data_dir, "games"))


@job
def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schedule's weekly connected components, within which ratings are comparable."""
    return compute_weekly_components(read_feed(spark, data_dir, "games"))


@job
def win_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest win path from each season's wins leader to every other team."""
    return find_shortest_win_paths(read_feed(spark, data_dir, "games"))
