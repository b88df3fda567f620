"""Helpers for running streaming queries that write to tables.

Feed rows can arrive days late and must not be dropped, so these streams use no watermarks. Each
micro-batch's changes are merged into the table with an idempotent write. Combined with Spark's
checkpoints, this gives exactly-once semantics, including across restarts.

Spark's state store holds only aggregates. Rows needed for deduplication or for combining with later
rows go to a history table (ledger), from which each batch reads only the affected weeks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from chaincrew.functions.expressions import named
from chaincrew.operators.joins import skew_safe_join
from chaincrew.sources.feeds import stream_feed, clean_plays
from chaincrew.sources.tables import Table
from chaincrew.sources.workspace import LoopCheckpointer, resolve_output_dir

# Partition value for tables keyed by game, such as 202203. Concurrent games share a partition,
# so an upsert rewrites little more than the rows that can change.
_PLAYING_WEEK = "bigint(season) * 100 + week"
# A game is partitioned by its earliest week. Any previous version of its row is within this range.
WEEK_RANGE_AGGREGATES = {
    "playing_week": f"min({_PLAYING_WEEK})",
    "last_week_seen": f"max({_PLAYING_WEEK})",
}

BatchHandler = Callable[[DataFrame], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming query.

    Without an ``interval``, such as ``"30 seconds"``, the query stops once it has caught up.
    """

    batch_bytes: int = 64 * 2**30
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def stream_plays(spark: SparkSession, data_dir: str, pace: TriggerConfig) -> DataFrame:
    """Read the play feed as a stream, with the same cleaning as the batch reader."""
    return clean_plays(stream_feed(spark, data_dir, "plays", pace.batch_bytes))


def with_materialized_batch(spark: SparkSession, handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` so that each batch is materialized first.

    The handler can then read the batch repeatedly without rerunning stateful operators, and its
    joins are planned using the batch's actual size.
    """
    checkpointer = LoopCheckpointer(spark, "batch")
    return lambda batch: handler(checkpointer.save(batch))


def run_stream(
    stream: DataFrame,
    table: Table,
    handler: BatchHandler,
    output_mode: str,
    pace: TriggerConfig,
) -> None:
    """Pass each micro-batch of ``stream`` to ``handler``, resuming from the table's checkpoint."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{table.path}.progress")
        .trigger(**trigger)
        .foreachBatch(lambda batch, _batch_id: handler(batch))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_or_empty(table: Table, template: DataFrame) -> DataFrame:
    """Read the table if it exists, or return an empty DataFrame with the schema of ``template``."""
    return table.read() if table.exists() else empty_like(template)


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns of a batch or streaming DataFrame."""
    columns = {name: f"cast(NULL AS {dtype})" for name, dtype in df.dtypes}
    return df.sparkSession.range(0).select(*named(**columns))


def upsert_aggregates(
    aggregated: DataFrame, table: Table, keys: Sequence[str], pace: TriggerConfig
) -> DataFrame:
    """Upsert a streaming aggregation that includes ``WEEK_RANGE_AGGREGATES``; return the table."""

    def process_batch(batch: DataFrame) -> None:
        table.upsert(batch, keys, _find_affected_partitions(table, batch))

    run_stream(
        aggregated,
        table,
        with_materialized_batch(table.spark, process_batch),
        "update",
        pace,
    )
    return read_or_empty(table, aggregated).drop(*WEEK_RANGE_AGGREGATES)


def upsert_distinct_counts(
    stream: DataFrame,
    table: Table,
    keys: Sequence[str],
    distinct_column: str,
    pace: TriggerConfig,
    **aggregates: str,
) -> DataFrame:
    """Maintain each group's ``n_rows``, ``aggregates`` and distinct count (``n_distinct``).

    Structured Streaming has no exact distinct count, so the aggregation also keeps a group per
    value. This distributes the state and partially aggregates hot values before the shuffle. A
    value is new if all its rows arrived in this batch. New values are added to the stored count,
    unless ``n_rows`` shows that the batch has already been applied.
    """
    exploded = stream.selectExpr(
        "*",
        "current_timestamp() AS batch_time",
        f"explode(array(NULL, struct({distinct_column}))) AS value",
    )
    agg_exprs = named(
        n_rows="count(*)", **aggregates, is_new="min(batch_time) = max(batch_time)"
    )
    aggregated = exploded.groupBy(*keys, "value").agg(*agg_exprs)
    group_key = struct(*keys).alias("group")

    def merge_distinct_counts(batch: DataFrame, existing: DataFrame) -> DataFrame:
        increments = (
            batch.filter("value IS NOT NULL AND is_new").groupBy(group_key).count()
        )
        previous_counts = existing.groupBy(group_key).agg(
            *named(before="max(struct(n_rows, n_distinct))")
        )
        group_totals = batch.filter("value IS NULL").select("*", group_key)
        return (
            group_totals.join(increments, "group", "left")
            .join(previous_counts, "group", "left")
            .selectExpr(
                *keys,
                "n_rows",
                *aggregates,
                """CASE WHEN is_new THEN count WHEN before.n_rows = n_rows THEN before.n_distinct
                    ELSE before.n_distinct + coalesce(count, 0) END AS n_distinct""",
            )
        )

    def process_batch(batch: DataFrame) -> None:
        partitions = _find_affected_partitions(table, batch.filter("value IS NULL"))
        table.upsert(
            merge_distinct_counts(
                batch, table.read(partitions) if partitions else empty_counts
            ),
            keys,
            partitions,
        )

    empty_counts = empty_like(aggregated).selectExpr(
        *keys, "n_rows", *aggregates, "0L AS n_distinct"
    )
    run_stream(
        aggregated,
        table,
        with_materialized_batch(table.spark, process_batch),
        "update",
        pace,
    )
    return read_or_empty(table, empty_counts)


def _find_affected_partitions(table: Table, updates: DataFrame) -> set[int]:
    """Return the partitions of the updated rows and any that may hold their previous versions."""
    if not table.exists():
        return set()
    end_column = (
        "last_week_seen" if "last_week_seen" in updates.columns else table.partition_by
    )
    week_ranges = updates.select(table.partition_by, end_column).distinct().collect()
    existing_weeks = (
        table.stored_partitions()
        if any(start < end for start, end in week_ranges)
        else []
    )
    return {
        week
        for start, end in week_ranges
        for week in (start, *existing_weeks)
        if start <= week <= end
    }


def calendar_week(time_expr: str) -> str:
    """Return SQL for the week index (weeks start on Wednesday) that partitions time-keyed tables."""
    return f"floor((unix_date(date({time_expr})) + 1) / 7)"


def get_nearby_weeks(df: DataFrame, time_column: str, interval: str) -> set[int]:
    """Return the calendar weeks within a short ``interval``, such as ``10 minutes``, of any row."""
    week_bounds = ", ".join(
        calendar_week(f"{time_column} {sign} INTERVAL {interval}") for sign in "-+"
    )
    return {
        row[0]
        for row in df.selectExpr(f"explode(array({week_bounds}))").distinct().collect()
    }


def get_weekly_tables(
    spark: SparkSession, output_dir: str | None, *names: str
) -> list[Table]:
    """Return the named tables in one output directory, partitioned by ``calendar_week``."""
    base_dir = resolve_output_dir(spark, output_dir)
    return [Table.named(spark, base_dir, name, "calendar_week") for name in names]


def filter_to_batch_games(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``df`` to the games present in ``batch``."""
    return skew_safe_join(
        df, batch.select("game_id").distinct(), "game_id", "left_semi"
    )
