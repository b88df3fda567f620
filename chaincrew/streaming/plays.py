"""Streaming jobs for the play feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, window

from chaincrew.catalog import job
from chaincrew.functions.aggregates import lenient_sum
from chaincrew.functions.clock import seconds_between
from chaincrew.functions.expressions import named
from chaincrew.functions.plays import is_garbage_time, is_scrimmage, is_late_arriving
from chaincrew.operators.sieve import find_duplicate_keys, split_by_key_filter
from chaincrew.sources.tables import Table
from chaincrew.streaming.runner import (
    AVAILABLE_NOW,
    WEEK_RANGE_AGGREGATES,
    BatchHandler,
    TriggerConfig,
    calendar_week,
    empty_like,
    run_stream,
    upsert_distinct_counts,
    stream_plays,
    filter_to_batch_games,
    with_materialized_batch,
    read_or_empty,
    get_weekly_tables,
    get_nearby_weeks,
)

PLAY_KEY = ["game_id", "play_seq"]
SESSION_GAP = "15 minutes"
WINDOW_LENGTH = "30 minutes"
WINDOW_STEP = "10 minutes"


def append_new_plays(table: Table, batch: DataFrame) -> None:
    """Deduplicate the batch and append the plays that are not yet in the table.

    Deduplicating against the table itself makes replays idempotent. Duplicates are identical in
    every column, so only the stored keys for the batch's weeks and games are compared.
    """
    if not table.exists():
        _append_new_plays(table, batch, batch.select(*PLAY_KEY).limit(0))
        return
    games = batch.select("game_id", "season", "week").distinct().persist()
    try:
        seasons, weeks = games.selectExpr(
            "collect_set(season)", "collect_set(week)"
        ).first()
        existing_keys = (
            table.read(seasons).filter(col("week").isin(weeks)).select(*PLAY_KEY)
        )
        _append_new_plays(
            table, batch, existing_keys.join(games, "game_id", "left_semi")
        )
    finally:
        games.unpersist()


def _append_new_plays(table: Table, batch: DataFrame, existing_keys: DataFrame) -> None:
    """Append new plays, comparing full rows only where the key suggests a duplicate."""
    duplicate_keys = find_duplicate_keys(
        batch.select(*PLAY_KEY).union(existing_keys), PLAY_KEY
    ).persist()
    try:
        possible_duplicates, new_plays = split_by_key_filter(batch, duplicate_keys)
        table.append(
            new_plays.unionByName(
                possible_duplicates.join(
                    existing_keys, PLAY_KEY, "left_anti"
                ).distinct()
            )
        )
    finally:
        duplicate_keys.unpersist()


def aggregate_momentum_windows(calls: DataFrame) -> DataFrame:
    """Aggregate plays, yards and EPA per offense in 30-minute windows sliding every 10 minutes."""
    windows = calls.groupBy(
        "game_id", "offense", window("played_at", WINDOW_LENGTH, WINDOW_STEP)
    )
    aggregates = {
        "n_plays": "count(*)",
        "yards": lenient_sum("yards_gained"),
        "epa_tot": lenient_sum("epa"),
    }
    return windows.agg(*named(**aggregates)).selectExpr(
        "game_id",
        "offense",
        "window.start AS window_start",
        "window.end AS window_end",
        *aggregates,
        f"{calendar_week('window.start')} AS calendar_week",
    )


def update_windows(ledger: Table, windows: Table, calls: DataFrame) -> None:
    """Store a deduplicated batch of plays and recompute its games' windows in the affected weeks.

    Weekly partitions are rewritten in full, so a join to find only changed windows saves nothing.
    """
    weeks = get_nearby_weeks(calls, "played_at", WINDOW_LENGTH)
    existing_weeks = weeks.intersection(ledger.stored_partitions())
    # A new week contains only the batch's games and needs no join. Sort it by game so that partial
    # aggregation reduces plays to windows before the shuffle, however many tasks read it.
    ledger.append_missing(
        calls, PLAY_KEY, order_by=PLAY_KEY if weeks - existing_weeks else ()
    )
    stored_plays = ledger.read(weeks)
    week = col("calendar_week")
    plays = stored_plays.filter(~week.isin(existing_weeks)).unionByName(
        filter_to_batch_games(stored_plays.filter(week.isin(existing_weeks)), calls)
    )
    affected_weeks = windows.partitions_of(aggregate_momentum_windows(calls))
    # Skip windows that end in an unread week: they may be incomplete and contain no new plays.
    is_complete = expr(calendar_week("window_end")).isin(weeks)
    updates = aggregate_momentum_windows(plays).filter(
        week.isin(affected_weeks) & is_complete
    )
    windows.upsert(updates, ["game_id", "offense", "window_start"], affected_weeks)


def aggregate_time_buckets(plays: DataFrame) -> DataFrame:
    """Aggregate each game's plays into ``SESSION_GAP`` buckets, which cannot span two sessions."""
    buckets = plays.groupBy("game_id", window("played_at", SESSION_GAP)).agg(
        *named(
            first_play_at="min(played_at)",
            last_play_at="max(played_at)",
            n_plays="count(*)",
            n_touchdowns="count_if(td_play = 1)",
        )
    )
    return buckets.selectExpr("* EXCEPT (window)", "window.start AS slot")


def sessionize_buckets(buckets: DataFrame) -> DataFrame:
    """Merge each game's time buckets into sessions, windowing over buckets rather than plays."""
    game_window = "OVER (PARTITION BY game_id ORDER BY slot)"
    exceeds_gap = (
        f"first_play_at - lag(last_play_at) {game_window} > INTERVAL {SESSION_GAP}"
    )
    sessionized = buckets.selectExpr("*", f"{exceeds_gap} AS after_break").selectExpr(
        "*", f"count_if(after_break) {game_window} AS session_no"
    )
    sessions = sessionized.groupBy("game_id", "session_no").agg(
        *named(
            calendar_week=calendar_week("min(first_play_at)"),
            first_play_at="min(first_play_at)",
            last_play_at="max(last_play_at)",
            n_plays="sum(n_plays)",
            n_touchdowns="sum(n_touchdowns)",
        )
    )
    return sessions.drop("session_no")


def update_sessions(ledger: Table, sessions: Table, plays: DataFrame) -> None:
    """Store a deduplicated batch of plays and rebuild its games' sessions in the nearby weeks.

    The set of weeks read is expanded until no session of those games crosses its boundary.
    """
    ledger.append_missing(plays, PLAY_KEY)
    weeks, game_plays = set(), plays
    while (
        unread_weeks := get_nearby_weeks(game_plays, "played_at", SESSION_GAP) - weeks
    ):
        weeks |= unread_weeks
        game_plays = filter_to_batch_games(ledger.read(weeks), plays)
    sessions.upsert(
        sessionize_buckets(aggregate_time_buckets(game_plays)), ["game_id"], weeks
    )


def _stream_deduplicated_plays(
    plays: DataFrame, table: Table, process_batch: BatchHandler, pace: TriggerConfig
) -> None:
    """Pass each batch's distinct timestamped plays, with ``calendar_week``, to the handler."""
    timestamped_plays = plays.filter("played_at IS NOT NULL")
    plays_with_week = timestamped_plays.selectExpr(
        "*", f"{calendar_week('played_at')} AS calendar_week"
    )
    handler = with_materialized_batch(table.spark, process_batch)
    run_stream(
        plays_with_week, table, lambda batch: handler(batch.distinct()), "append", pace
    )


@job
def stream_play_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest plays into a season-partitioned table exactly once, despite redelivery or restarts."""
    table = Table.named(spark, output_dir, "ingested_plays")
    plays = stream_plays(spark, data_dir, pace)
    run_stream(plays, table, partial(append_new_plays, table), "append", pace)
    return read_or_empty(table, plays)


@job
def stream_game_efficiency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running efficiency totals per game and offense, excluding garbage time."""
    eligible_plays = stream_plays(spark, data_dir, pace).filter(
        is_scrimmage() & ~is_garbage_time()
    )
    totals = upsert_distinct_counts(
        eligible_plays.withColumnRenamed("offense_play", "offense"),
        Table.named(spark, output_dir, "live_efficiency", "playing_week"),
        ["game_id", "offense"],
        "drive_id",
        pace,
        tds=lenient_sum("td_play"),
        epa_tot=lenient_sum("epa"),
        last_play_seq="max(play_seq)",
        **WEEK_RANGE_AGGREGATES,
    )
    return totals.selectExpr(
        "game_id",
        "offense",
        "n_rows AS n",
        "n_distinct AS n_drive",
        "tds",
        "epa_tot",
        "epa_tot / n_rows AS epapp",
        "tds / n_distinct AS td_rate",
        "last_play_seq",
    )


@job
def stream_offense_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each offense's momentum in 30-minute sliding windows, updating them for late plays."""
    ledger, windows = get_weekly_tables(
        spark, output_dir, "offense_calls", "offense_windows"
    )
    plays = (
        stream_plays(spark, data_dir, pace)
        .filter(is_scrimmage())
        .dropna(subset="offense_play")
    )
    plays = plays.selectExpr(
        *PLAY_KEY, "offense_play AS offense", "played_at", "yards_gained", "epa"
    )
    _stream_deduplicated_plays(
        plays, windows, partial(update_windows, ledger, windows), pace
    )
    return read_or_empty(windows, aggregate_momentum_windows(plays)).drop(
        "calendar_week"
    )


@job
def stream_game_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Split each game into sessions of continuous play to identify half-times and delays.

    Spark's built-in session windows would drop late plays, so the sessions of each game in a batch
    are rebuilt from its stored plays and replace the previous ones.
    """
    ledger, sessions = get_weekly_tables(
        spark, output_dir, "timed_plays", "game_sessions"
    )
    plays = stream_plays(spark, data_dir, pace).select(
        *PLAY_KEY, "played_at", "td_play"
    )
    _stream_deduplicated_plays(
        plays, sessions, partial(update_sessions, ledger, sessions), pace
    )
    return read_or_empty(
        sessions, sessionize_buckets(aggregate_time_buckets(empty_like(plays)))
    ).drop("calendar_week")


@job
def stream_feed_lag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor the play feed's hourly volume, late arrivals and missing timestamps."""
    arrivals = stream_plays(spark, data_dir, pace).select(
        "game_id",
        *named(
            hour_start="date(loaded_at)::timestamp_ntz + make_dt_interval(0, hour(loaded_at))",
            untimed="played_at IS NULL",
        ),
        is_late_arriving().alias("late"),
        floor(seconds_between("played_at", "loaded_at")).cast("bigint").alias("lag"),
    )
    aggregates = {
        "n_untimed": "count_if(untimed)",
        "n_late": "count_if(late)",
        "max_lag_seconds": "max(lag)",
    }
    (table,) = get_weekly_tables(spark, output_dir, "feed_lag")
    week_expr = calendar_week("hour_start")
    hourly_metrics = upsert_distinct_counts(
        arrivals,
        table,
        ["hour_start"],
        "game_id",
        pace,
        **aggregates,
        calendar_week=week_expr,
    )
    return hourly_metrics.selectExpr(
        "hour_start", "n_rows", "n_distinct AS n_games", *aggregates
    )
