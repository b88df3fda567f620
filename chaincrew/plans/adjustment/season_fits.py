"""Full-season ridge models of points per game and play-level EPA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from chaincrew.catalog import job
from chaincrew.functions.expressions import named, explode_rows
from chaincrew.operators.ordered import number_rows
from chaincrew.operators.ridge import fit_ridge, summarize_cells
from chaincrew.plans.adjustment.observations import FACTORS, postseason_last
from chaincrew.plans.adjustment.opp_adj import SIDES, last_weeks, season_to_date
from chaincrew.plans.efficiency.form import rated_plays
from chaincrew.plans.schedule.games import filter_scored_games, build_team_results
from chaincrew.settings import RIDGE_PENALTY
from chaincrew.sources.feeds import load_plays, read_feed
from chaincrew.sources.tables import Table
from chaincrew.sources.workspace import materialize


def build_scoring_observations(games: DataFrame) -> DataFrame:
    """Return two rows per scored game, with each team as ``offense`` and its points as ``value``."""
    return build_team_results(filter_scored_games(games)).select(
        "season",
        "week",
        "season_type",
        "game_id",
        *named(location="side", offense="team", defense="opp", value="points"),
    )


def index_factor_levels(observations: DataFrame) -> DataFrame:
    """Index each season's factor levels from 0, sorted by factor and then in code point order."""
    exploded_levels = explode_rows(
        *[
            {"block": str(i), "factor": f"'{name}'", "level": name}
            for i, name in enumerate(FACTORS)
        ]
    )
    distinct_levels = observations.select("season", exploded_levels).distinct()
    indexed_levels = number_rows(
        distinct_levels, ["season"], ["block", "level"], "place", start=0
    )
    return indexed_levels.selectExpr(
        "season", "int(place) AS column_no", "factor", "level"
    )


def encode_design_matrix(
    observations: DataFrame, level_indices: DataFrame
) -> DataFrame:
    """Add each factor's one-hot column index and the season's total column count."""
    encoded_df = observations
    for factor in FACTORS:
        lookup_df = level_indices.filter(f"factor = '{factor}'").selectExpr(
            "season", f"level AS {factor}", f"column_no AS {factor}_index"
        )
        # Broadcast only locations: there are two per season, while the team count is unbounded.
        lookup_df = broadcast(lookup_df) if factor == "location" else lookup_df
        encoded_df = encoded_df.join(lookup_df, ["season", factor])
    column_counts = level_indices.groupBy("season").agg(
        *named(n_columns="int(count(*))")
    )
    return encoded_df.join(broadcast(column_counts), "season").select(
        *observations.columns, *[f"{factor}_index" for factor in FACTORS], "n_columns"
    )


def fit_scoring_coefficients(
    games: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit one ridge model of points per season and return all coefficients."""
    cell_stats = summarize_cells(
        build_scoring_observations(games), ["season", *FACTORS], ["value"]
    )
    return fit_ridge(cell_stats, ["season"], FACTORS, [("value", penalty)]).selectExpr(
        "season", "factor", "level", "n", "effect[0] AS estimate", "rating[0] AS rating"
    )


def fit_play_ratings(plays: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit adjusted offensive and defensive EPA per play, pre-aggregating plays by matchup."""
    cell_stats = summarize_cells(
        rated_plays(plays).dropna(subset=SIDES), ["season", *SIDES], ["epa"]
    )
    cell_stats = materialize(cell_stats, "matchups")
    coefficients = fit_ridge(cell_stats, ["season"], SIDES, [("epa", penalty)]).filter(
        f"factor IN {SIDES}"
    )
    return coefficients.groupBy("season", *named(team="level")).agg(
        *named(
            **{f"n_{side}": f"sum(if(factor = '{side}', n, 0))" for side in SIDES},
            **{
                f"{side}_rating": f"max(if(factor = '{side}', rating[0], NULL))"
                for side in SIDES
            },
        )
    )


@job
def expand_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the season-to-date scoring observations for each week."""
    observations, _ = postseason_last(
        build_scoring_observations(read_feed(spark, data_dir, "games"))
    )
    return season_to_date(observations, last_weeks(observations)).selectExpr(
        "season",
        "as_of_week",
        "game_id",
        "location",
        "week AS true_week",
        "offense",
        "defense",
        "value",
    )


@job
def one_hot_design(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the scoring observations as sparse indices and publish the index mapping."""
    observations = build_scoring_observations(read_feed(spark, data_dir, "games")).drop(
        "week", "season_type"
    )
    index_table = Table.named(spark, output_dir, "design_columns")
    return encode_design_matrix(
        observations, index_table.overwrite(index_factor_levels(observations))
    )


@job
def grouped_ridge(
    spark: SparkSession, data_dir: str, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit a ridge model of points per season and return its coefficients, with home advantage."""
    return fit_scoring_coefficients(read_feed(spark, data_dir, "games"), penalty)


@job
def play_level_ridge(
    spark: SparkSession, data_dir: str, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit opponent-adjusted play-level EPA with one high-dimensional ridge model per season."""
    return fit_play_ratings(load_plays(spark, data_dir), penalty)
