"""Parse raw betting quotes and select one representative line per game."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from chaincrew.catalog import job
from chaincrew.functions.betting import PROVIDER_PRIORITY, grade_bet, provider_rank
from chaincrew.functions.clock import parse_utc_kickoff
from chaincrew.functions.expressions import named
from chaincrew.functions.numbers import parse_decimal
from chaincrew.operators.joins import skew_safe_join
from chaincrew.settings import SEASONS
from chaincrew.sources.feeds import read_feed
from chaincrew.sources.tables import Table
from chaincrew.sources.workspace import resolve_output_dir


def parse_quote_numbers(quotes: DataFrame) -> DataFrame:
    """Parse the ``spread`` and ``over_under`` strings as numbers; malformed values become null."""
    return quotes.withColumns(
        {name: parse_decimal(name) for name in ("spread", "over_under")}
    )


def filter_timestamped_spreads(quotes: DataFrame) -> DataFrame:
    """Return the parsed quotes that have a non-null provider, timestamp and spread."""
    return parse_quote_numbers(quotes).dropna(
        subset=["provider", "quoted_at", "spread"]
    )


def add_parse_status(quotes: DataFrame) -> DataFrame:
    """Add ``spread_status`` and ``total_status``: ``ok``, ``missing`` or ``unreadable``."""
    return quotes.withColumns(
        {
            status_col: when(isnull(raw_col), "missing")
            .when(parse_decimal(raw_col).isNull(), "unreadable")
            .otherwise("ok")
            for status_col, raw_col in (
                ("spread_status", "spread"),
                ("total_status", "over_under"),
            )
        }
    )


def flag_duplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Add ``repeat_of``: for duplicates, the ``line_seq`` of the first occurrence; else null."""
    packed_df = quotes.selectExpr("line_seq", "struct(* EXCEPT (line_seq)) AS content")
    duplicates = (
        packed_df.groupBy("content")
        .agg(*named(first_seq="min(line_seq)", copies="count(*)"))
        .filter("copies > 1")
    )
    joined_df = skew_safe_join(packed_df, duplicates, "content", "left")
    return joined_df.selectExpr(
        "line_seq", "content.*", "nullif(first_seq, line_seq) AS repeat_of"
    )


def select_game_lines(
    quotes: DataFrame, priority: Sequence[str] = PROVIDER_PRIORITY, **aggregates: str
) -> DataFrame:
    """Return each game's first quote from its top-priority provider, with the highest total quoted.

    The selected spread is kept even if it is null. Providers not in ``priority`` rank last and are
    reported as null. This is a single aggregation with fixed-size state, so it supports streaming.
    """
    ranked_quotes = parse_quote_numbers(quotes).withColumn(
        "place", provider_rank(priority)
    )
    quote_struct = f"""struct(
        coalesce(place, {len(priority) + 1}) AS place, line_seq, season, week, season_type,
        if(place IS NULL, NULL, provider) AS provider, spread, formatted_spread,
        home_score, away_score
    )"""
    game_lines = ranked_quotes.groupBy("game_id").agg(
        *named(
            chosen=f"min({quote_struct})",
            over_under="max(over_under)",
            n_quotes="count(*)",
        ),
        *named(**aggregates),
    )
    return game_lines.select(
        "game_id", "chosen.*", "over_under", "n_quotes", *aggregates
    ).drop("place")


def preaggregate_quotes(
    quotes: DataFrame,
    group_cols: Sequence[str],
    priority: Sequence[str] = PROVIDER_PRIORITY,
) -> DataFrame:
    """Return the top-priority quote and the highest total per game and ``group_cols``.

    ``select_game_lines`` selects the same line and total from this result as from the full input.
    """
    ranked_quotes = quotes.withColumns(
        {"place": provider_rank(priority), "total": parse_decimal("over_under")}
    )
    quote_struct = f"""struct(
        coalesce(place, {len(priority) + 1}) AS place, line_seq, season, week, season_type,
        provider, spread, formatted_spread, home_score, away_score
    )"""
    best_quotes = ranked_quotes.groupBy("game_id", *group_cols).agg(
        *named(best=f"min({quote_struct})", over_under="max_by(over_under, total)")
    )
    return best_quotes.select("game_id", *group_cols, "best.*", "over_under").drop(
        "place"
    )


def get_closing_quotes(quotes: DataFrame, games: DataFrame) -> DataFrame:
    """Return each provider's last quote at or before kickoff, with season and score from ``games``."""
    schedule = games.select(
        "game_id",
        "season",
        "home_points",
        "away_points",
        parse_utc_kickoff().alias("kickoff"),
    )
    joined_df = skew_safe_join(
        filter_timestamped_spreads(quotes).drop("season"), schedule, "game_id"
    )
    closing_quotes = (
        joined_df.filter("quoted_at <= kickoff")
        .groupBy("game_id", "provider", "season", "home_points", "away_points")
        .agg(*named(quote="max(struct(quoted_at, line_seq, spread, over_under))"))
    )
    score_cols = named(
        result="home_points - away_points", points="home_points + away_points"
    )
    return closing_quotes.select(
        "game_id", "provider", "season", "quote.*", *score_cols
    )


@job
def read_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
) -> DataFrame:
    """Publish parsed quotes with duplicates flagged, and quarantine malformed raw rows."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    quotes = read_feed(spark, data_dir, "betting_lines", seasons)
    malformed_quotes = add_parse_status(quotes).filter(
        "'unreadable' IN (spread_status, total_status)"
    )
    Table.named(spark, resolved_dir, "quarantine/betting_lines").overwrite(
        malformed_quotes
    )
    parsed_quotes = parse_quote_numbers(
        add_parse_status(flag_duplicate_quotes(quotes))
    ).select(
        "line_seq",
        "game_id",
        "season",
        "week",
        "provider",
        "quoted_at",
        "spread",
        "over_under",
        "spread_status",
        "total_status",
        "repeat_of",
    )
    return Table.named(spark, resolved_dir, "typed_lines").overwrite(parsed_quotes)


@job
def preferred_line(
    spark: SparkSession, data_dir: str, priority: Sequence[str] = PROVIDER_PRIORITY
) -> DataFrame:
    """Select one line per game by provider priority and attach the highest quoted total."""
    return select_game_lines(
        read_feed(spark, data_dir, "betting_lines"), priority
    ).select(
        "game_id",
        "season",
        "week",
        "season_type",
        "provider",
        "spread",
        "over_under",
        "formatted_spread",
        "home_score",
        "away_score",
    )


@job
def closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each provider's last spread and total before kickoff against the final score."""
    closing_quotes = get_closing_quotes(
        read_feed(spark, data_dir, "betting_lines"), read_feed(spark, data_dir, "games")
    )
    return closing_quotes.select(
        "game_id",
        "provider",
        "season",
        "line_seq",
        "quoted_at",
        "spread",
        "over_under",
        "result",
        grade_bet("result + spread").alias("home_bet"),
        grade_bet("points - over_under", above="Over", below="Under").alias(
            "total_bet"
        ),
    )
