"""Team-season similarity: style clustering, nearest neighbors and talent imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chaincrew.catalog import job
from chaincrew.functions.expressions import named
from chaincrew.functions.numbers import is_finite
from chaincrew.operators.clustering import k_means, standardize
from chaincrew.operators.joins import skew_safe_join
from chaincrew.operators.neighbors import nearest_neighbors
from chaincrew.operators.ordered import Ordering
from chaincrew.plans.efficiency.metrics import aggregate_plays, compute_season_metrics
from chaincrew.plans.efficiency.preseason import TEAM_SEASON_KEYS
from chaincrew.plans.schedule.games import WEEK_ORDINAL, explode_by_team
from chaincrew.settings import MIN_SEASON_PLAYS
from chaincrew.sources.feeds import load_plays, load_talent, read_feed
from chaincrew.sources.workspace import materialize

STYLE_FEATURES = ("pass_share", "sr", "epapp", "explosiveness")


def build_style_profiles(
    plays: DataFrame, min_plays: int = MIN_SEASON_PLAYS
) -> DataFrame:
    """Build standardized style features per offense and season with at least ``min_plays``."""
    offense_metrics = compute_season_metrics(aggregate_plays(plays), ["offense"])
    profiles = (
        offense_metrics.filter(f"team IS NOT NULL AND n >= {min_plays}")
        .filter(is_finite("epapp") & is_finite("explosiveness"))
        .withColumn("pass_share", expr("n_pass / n"))
        .select(*TEAM_SEASON_KEYS, *STYLE_FEATURES)
    )
    return standardize(materialize(profiles, "profiles"), STYLE_FEATURES)


def get_opening_elo(games: DataFrame) -> DataFrame:
    """Return each team's first non-null pregame Elo per season, or null if it has none."""
    team_games = explode_by_team(games).selectExpr(
        "*", "if(side = 'home', home_pregame_elo, away_pregame_elo) AS elo"
    )
    order_expr = (
        f"if(elo IS NULL, NULL, struct({WEEK_ORDINAL}, game_id, side = 'away'))"
    )
    return team_games.groupBy(*TEAM_SEASON_KEYS).agg(
        *named(elo=f"min_by(elo, {order_expr})")
    )


def fill_talent(games: DataFrame, talent: DataFrame, k: int = 5) -> DataFrame:
    """Impute missing talent with the mean of the ``k`` rated team-seasons nearest in Elo."""
    team_seasons = materialize(
        get_opening_elo(games).join(talent, TEAM_SEASON_KEYS, "left"), "team-seasons"
    )
    estimates = _estimate_talent_by_elo(team_seasons.filter("elo IS NOT NULL"), k)
    return skew_safe_join(team_seasons, estimates, "elo", "left").select(
        *TEAM_SEASON_KEYS,
        "elo",
        *named(
            talent="coalesce(talent, estimate)",
            was_imputed="talent IS NULL AND estimate IS NOT NULL",
        ),
    )


def _estimate_talent_by_elo(team_seasons: DataFrame, k: int) -> DataFrame:
    """Compute the k-nearest-neighbor talent estimate for each distinct Elo value.

    Donors are team-seasons with a talent rating. Only the first ``k`` donors per Elo value can be
    selected, and the nearest ones lie within ``k`` distinct donor values on either side. The search
    is therefore exact while comparing only a few candidates per distinct value.
    """
    donors = (
        team_seasons.filter("talent IS NOT NULL")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY elo ORDER BY season, team) AS turn"
        )
        .filter(f"turn <= {k}")
        .selectExpr("elo", "struct(elo AS donor_elo, season, team, talent) AS donor")
    )
    donors_by_elo = (
        donors.unionByName(
            team_seasons.select("elo").distinct(), allowMissingColumns=True
        )
        .groupBy("elo")
        .agg(*named(donors="collect_list(donor)"))
    )
    elo_ordering = Ordering([], ["elo"])
    indexed = elo_ordering.totals_before(
        elo_ordering.split(donors_by_elo), place="int(size(donors) > 0)"
    )
    search_positions = indexed.selectExpr(
        "elo", f"explode(sequence(place - {k}, place + {k - 1})) AS place"
    )
    candidates = search_positions.join(
        indexed.selectExpr("place", "inline(donors)"), "place"
    )
    distance_window = (
        "OVER (PARTITION BY elo ORDER BY abs(bigint(donor_elo) - elo), season, team)"
    )
    nearest = candidates.selectExpr(
        "*", f"row_number() {distance_window} AS turn"
    ).filter(f"turn <= {k}")
    return nearest.groupBy("elo").agg(*named(estimate="avg(talent)"))


@job
def team_style_clusters(
    spark: SparkSession, data_dir: str, styles: int = 6
) -> DataFrame:
    """Cluster team-seasons into offensive styles by pass share, success, EPA and explosiveness."""
    clustered = k_means(
        build_style_profiles(load_plays(spark, data_dir)), STYLE_FEATURES, styles
    )
    return clustered.drop(*STYLE_FEATURES)


@job
def similar_teams(spark: SparkSession, data_dir: str, neighbors: int = 5) -> DataFrame:
    """Find each offense's nearest neighbors by style among other schools' seasons."""
    profiles = build_style_profiles(load_plays(spark, data_dir))
    return nearest_neighbors(
        profiles, TEAM_SEASON_KEYS, STYLE_FEATURES, "team", neighbors
    )


@job
def impute_talent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing talent ratings from the five team-seasons nearest in Elo."""
    return fill_talent(
        read_feed(spark, data_dir, "games"), load_talent(spark, data_dir)
    )
