"""School name normalization: resolve known aliases and fuzzy-match unknown names."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, translate, trim

from chaincrew.catalog import job
from chaincrew.functions.expressions import named
from chaincrew.operators.fuzzy import fuzzy_join
from chaincrew.plans.pages.sections import extract_section_rows
from chaincrew.sources.feeds import read_feed
from chaincrew.sources.workspace import materialize

# Canonical names that are spelled differently in the schedule feed.
SCHEDULE_SPELLINGS = {"UL Monroe": "Louisiana Monroe", "UTSA": "UT San Antonio"}

NAME_COLUMNS = {
    "games": ("home_team", "away_team"),
    "plays": ("offense_play", "defense_play"),
    "team_talent": ("school",),
}


def resolve_aliases(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace exact alias matches with their canonical names. Resolution is not transitive."""
    alias_lookup = aliases.selectExpr(f"alias AS {column}", "canonical AS _canonical")
    resolved = df.join(alias_lookup, column, "left").withColumn(
        column, coalesce("_canonical", column)
    )
    return resolved.select(*df.columns)


def normalize_team_names(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Resolve aliases, then map the names to the schedule feed's spellings."""
    return resolve_aliases(df, column, aliases).replace(
        SCHEDULE_SPELLINGS, subset=[column]
    )


def count_name_occurrences(feeds: dict[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each raw name per feed in ``NAME_COLUMNS``."""
    name_dfs = [
        feeds[feed].select(
            *named(feed=f"'{feed}'", raw_name=f"explode(array({', '.join(columns)}))")
        )
        for feed, columns in NAME_COLUMNS.items()
    ]
    grouped = reduce(DataFrame.union, name_dfs).dropna().groupBy("feed", "raw_name")
    return grouped.agg(*named(n_mentions="count(*)"))


def suggest_team_matches(
    names: DataFrame, teams: DataFrame, max_distance: int = 2, max_suggestions: int = 3
) -> DataFrame:
    """Return the closest teams by edit distance for each distinct ``raw_name``.

    Matching ignores leading and trailing spaces and ASCII case. A name with no team within
    ``max_distance`` edits gets a single row with null match columns.
    """
    raw_names = names.select("raw_name", _normalize_name("raw_name").alias("raw_key"))
    team_names = teams.select("team", _normalize_name("team").alias("team_key"))
    candidates = fuzzy_join(
        raw_names.select("raw_key"), team_names.select("team_key"), max_distance
    )
    rank_expr = "row_number() OVER (PARTITION BY raw_key ORDER BY edit_distance, team)"
    ranked = candidates.join(team_names, "team_key").selectExpr(
        "*", f"{rank_expr} AS suggestion_rank"
    )
    top_matches = ranked.filter(f"suggestion_rank <= {max_suggestions}")
    return raw_names.join(top_matches, "raw_key", "left").select(
        "raw_name", "team", "edit_distance", "suggestion_rank"
    )


def _normalize_name(column: str) -> Column:
    return translate(trim(column), ascii_uppercase, ascii_lowercase)


@job
def canonicalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw name in the feeds to its canonical name and team id (null if unmatched)."""
    name_counts = count_name_occurrences(
        {feed: read_feed(spark, data_dir, feed) for feed in NAME_COLUMNS}
    )
    resolved = normalize_team_names(
        name_counts.selectExpr("*", "raw_name AS canonical"),
        "canonical",
        read_feed(spark, data_dir, "team_aliases"),
    )
    team_ids = read_feed(spark, data_dir, "teams").selectExpr(
        "team AS canonical", "team_id"
    )
    return resolved.join(team_ids, "canonical", "left").select(
        *resolved.columns, "team_id"
    )


@job
def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely school for each unknown name in the rating pages and the talent feed."""
    teams = read_feed(spark, data_dir, "teams")
    opponents = extract_section_rows(
        read_feed(spark, data_dir, "rating_pages")
    ).selectExpr("cells[1]")
    observed_names = (
        read_feed(spark, data_dir, "team_talent").select("school").union(opponents)
    )
    known_names = teams.select("team").union(
        read_feed(spark, data_dir, "team_aliases").select("alias")
    )
    unknown_names = observed_names.distinct().subtract(known_names).toDF("raw_name")
    return suggest_team_matches(materialize(unknown_names, "unknown-names"), teams)
