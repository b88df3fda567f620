"""Streaming jobs for the betting feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor

from chaincrew.catalog import job
from chaincrew.functions.clock import seconds_between
from chaincrew.operators.joins import skew_safe_join
from chaincrew.plans.betting.lines import select_game_lines
from chaincrew.sources.feeds import stream_feed
from chaincrew.sources.tables import Table
from chaincrew.streaming.plays import PLAY_KEY
from chaincrew.streaming.runner import (
    AVAILABLE_NOW,
    WEEK_RANGE_AGGREGATES,
    TriggerConfig,
    calendar_week,
    empty_like,
    run_stream,
    upsert_aggregates,
    stream_plays,
    with_materialized_batch,
    read_or_empty,
    get_weekly_tables,
    get_nearby_weeks,
)

REACTION_WINDOW_SECONDS = 600

_TOUCHDOWN_COLUMNS = (*PLAY_KEY, "event_time", "calendar_week")
_QUOTE_COLUMNS = (
    "game_id",
    "line_seq",
    "provider",
    "spread",
    "event_time",
    "calendar_week",
)


def build_market_events(plays: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union timestamped touchdowns and quotes into one feed. Only quotes have a ``line_seq``."""
    touchdowns = plays.filter("td_play = 1").selectExpr(
        *PLAY_KEY, "played_at AS event_time"
    )
    quote_events = quotes.selectExpr(
        "game_id", "line_seq", "provider", "spread", "quoted_at AS event_time"
    )
    events = touchdowns.unionByName(quote_events, allowMissingColumns=True).filter(
        "event_time IS NOT NULL"
    )
    return events.selectExpr("*", f"{calendar_week('event_time')} AS calendar_week")


def join_touchdowns_to_quotes(touchdowns: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each touchdown to the quotes in its reaction window, keeping unmatched touchdowns.

    The join key includes a time bucket, so each touchdown is compared with only two buckets of
    quotes. An inner join is used so that Spark can split a skewed bucket on either side.
    """
    touchdown_plays = touchdowns.selectExpr(
        *PLAY_KEY, "event_time AS played_at", "calendar_week"
    )
    bucketed_quotes = quotes.selectExpr(
        *_QUOTE_COLUMNS, f"{_build_time_bucket_expr('event_time')} AS slot"
    ).drop("calendar_week")
    delay = seconds_between("played_at", "event_time")
    candidates = _waiting(touchdown_plays, "played_at").join(
        bucketed_quotes, ["game_id", "slot"]
    )
    matches = candidates.filter(
        (delay > 0) & (delay <= REACTION_WINDOW_SECONDS)
    ).select(
        *PLAY_KEY,
        "line_seq",
        "played_at",
        "provider",
        "spread",
        floor(delay).cast("bigint").alias("delay_seconds"),
        "calendar_week",
    )
    unmatched = touchdown_plays.join(
        matches.select(*PLAY_KEY).distinct(), PLAY_KEY, "left_anti"
    )
    return matches.unionByName(unmatched, allowMissingColumns=True)


def update_reactions(
    touchdowns: Table, quotes: Table, matches: Table, events: DataFrame
) -> None:
    """Store a deduplicated batch and recompute matches for touchdowns spanning its time buckets."""
    touchdowns.append_missing(
        events.filter("line_seq IS NULL").select(*_TOUCHDOWN_COLUMNS), PLAY_KEY
    )
    quotes.append_missing(
        events.filter("line_seq IS NOT NULL").select(*_QUOTE_COLUMNS), ["line_seq"]
    )
    weeks = get_nearby_weeks(
        events, "event_time", f"{2 * REACTION_WINDOW_SECONDS} seconds"
    )
    batch_buckets = events.selectExpr(
        "game_id", f"{_build_time_bucket_expr('event_time')} AS slot"
    ).distinct()
    bucketed_touchdowns = _waiting(touchdowns.read(weeks), "event_time")
    affected = (
        skew_safe_join(
            bucketed_touchdowns, batch_buckets, ["game_id", "slot"], "left_semi"
        )
        .drop("slot")
        .distinct()
    )
    updates = join_touchdowns_to_quotes(affected, quotes.read(weeks))
    matches.upsert(updates, PLAY_KEY, matches.partitions_of(affected))


def _waiting(touchdowns: DataFrame, time_column: str) -> DataFrame:
    """Explode each touchdown into its own time bucket and the next one."""
    return touchdowns.selectExpr(
        "*",
        f"explode(array({_build_time_bucket_expr(time_column)}, {_build_time_bucket_expr(time_column)} + 1)) AS slot",
    )


def _build_time_bucket_expr(time_column: str) -> str:
    return f"({time_column} - TIMESTAMP_NTZ '0001-01-01') div INTERVAL '{REACTION_WINDOW_SECONDS}' SECOND"


@job
def stream_preferred_line(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each game's preferred line and highest over/under as quotes arrive."""
    quotes = stream_feed(spark, data_dir, "betting_lines", pace.batch_bytes)
    lines = select_game_lines(quotes, **WEEK_RANGE_AGGREGATES).select(
        "game_id",
        "line_seq",
        "provider",
        "spread",
        "over_under",
        "n_quotes",
        *WEEK_RANGE_AGGREGATES,
    )
    table = Table.named(spark, output_dir, "live_lines", "playing_week")
    return upsert_aggregates(lines, table, ["game_id"], pace)


@job
def stream_quotes_after_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match touchdowns to quotes in the next ten minutes to measure provider reaction time."""
    events = build_market_events(
        stream_plays(spark, data_dir, pace),
        stream_feed(spark, data_dir, "betting_lines", pace.batch_bytes),
    )
    *history_tables, matches = get_weekly_tables(
        spark, output_dir, "touchdowns", "timed_quotes", "quotes_after_scores"
    )
    handler = with_materialized_batch(
        spark, partial(update_reactions, *history_tables, matches)
    )
    run_stream(events, matches, lambda batch: handler(batch.distinct()), "append", pace)
    empty_events = empty_like(events)
    return read_or_empty(
        matches, join_touchdowns_to_quotes(empty_events, empty_events)
    ).drop("calendar_week")
