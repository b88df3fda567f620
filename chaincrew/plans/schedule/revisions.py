"""Upsert and version schedule revisions, which arrive as later fetches of individual rows."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.operators.ordered import Ordering
from chaincrew.plans.schedule.fetches import (
    FETCH_ORDER,
    add_null_fetch_metadata,
    get_latest_fetches,
    get_revised_game_ids,
)
from chaincrew.plans.schedule.game_info import GAME_INFO_FEEDS, update_game_info
from chaincrew.plans.upkeep import Run
from chaincrew.settings import SEASONS, DEFAULT_OPTIONS, ProductOptions
from chaincrew.sources.feeds import fingerprint, read_feed
from chaincrew.sources.schemas import GAMES
from chaincrew.sources.tables import Table
from chaincrew.sources.workspace import materialize

VERSIONED_COLUMNS = ("start_date", "venue", "home_points", "away_points")

_ROW_HASH = f"sha2(to_json(struct({', '.join(GAMES)})), 256)"


def merge_games(table: Table, games: DataFrame) -> None:
    """Upsert new and changed schedule rows as initial fetches, preserving applied revisions.

    A row hash of each initial fetch is stored so that later merges can detect changes.
    """
    initial_fetches = add_null_fetch_metadata(games).selectExpr(
        "*", f"{_ROW_HASH} AS first_digest"
    )
    if not table.exists():
        table.overwrite(initial_fetches)
        return
    changes = materialize(
        initial_fetches.join(table.read(), ["game_id", "first_digest"], "left_anti"),
        "games",
    )
    revised = (
        table.read()
        .filter("revision_id IS NOT NULL")
        .join(changes, "game_id", "left_semi")
    )
    fetches = changes.unionByName(
        revised.drop("first_digest"), allowMissingColumns=True
    )
    latest = get_latest_fetches(fetches, first_digest="max(first_digest)")
    table.upsert(materialize(latest, "landed-games"), ["game_id"])


def upsert_revisions(table: Table, revisions: DataFrame) -> None:
    """Upsert a batch of revisions into the stored schedule, rewriting only the changed seasons.

    The latest fetch is chosen across the stored row and the batch, so replayed, out-of-order and
    late-arriving batches are safe.
    """
    stored = table.read().join(get_revised_game_ids(revisions), "game_id", "left_semi")
    current = stored.selectExpr("*", "revision_id AS in_force")
    fetches = current.unionByName(revisions, allowMissingColumns=True)
    latest = get_latest_fetches(
        fetches, first_digest="max(first_digest)", in_force="max(in_force)"
    )
    changes = latest.filter("NOT revision_id <=> in_force").drop("in_force")
    table.upsert(materialize(changes, "revised-games"), ["game_id"])


def read_stored_schedule(table: Table) -> DataFrame:
    """Read the stored games with their current revision and change type vs. the initial fetch."""
    action = f"""CASE WHEN first_digest IS NULL THEN 'inserted'
                      WHEN first_digest = {_ROW_HASH} THEN 'unchanged' ELSE 'updated' END"""
    return table.read().selectExpr(*GAMES, "revision_id", f"{action} AS action")


def build_version_history(games: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new row whenever a game's versioned columns change."""
    columns = ["game_id", *FETCH_ORDER, *VERSIONED_COLUMNS]
    fetches = (
        add_null_fetch_metadata(games)
        .select(*columns)
        .union(revisions.select(*columns).distinct())
    )
    values = f"struct({', '.join(VERSIONED_COLUMNS)})"
    fetch_ordering = Ordering(["game_id"], FETCH_ORDER)
    with_previous = fetch_ordering.previous(
        fetch_ordering.split(fetches), before=values
    )
    changes = materialize(
        with_previous.filter(f"NOT before <=> {values}").drop("before"), "versions"
    )
    versions = fetch_ordering.following(
        fetch_ordering.number(changes, "version"), valid_to="fetched_at"
    )
    return versions.selectExpr(
        "game_id",
        "int(version) AS version",
        *VERSIONED_COLUMNS,
        "fetched_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


@job
def upsert_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently upsert games and revisions into the schedule table, keeping the latest fetch."""
    table = Table.named(spark, output_dir, "schedule")
    feed_fingerprint = fingerprint(spark, data_dir, ["games"])
    if table.recall("games_feed") != feed_fingerprint:
        table.remember("games_feed", None)
        merge_games(table, read_feed(spark, data_dir, "games"))
        table.remember("games_feed", feed_fingerprint)
    upsert_revisions(table, read_feed(spark, data_dir, "game_revisions"))
    return read_stored_schedule(table)


@job
def schedule_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the history of each game's kickoff, venue and score for point-in-time queries."""
    versions = build_version_history(
        read_feed(spark, data_dir, "games"),
        read_feed(spark, data_dir, "game_revisions"),
    )
    return Table.named(spark, output_dir, "schedule_versions", "is_current").overwrite(
        versions
    )


@job
def game_info_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
    options: ProductOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Apply schedule revisions to the stored ``game_info``, rebuilding only the affected seasons.

    New quotes are ingested the same way, and a run with no new input writes nothing. If the table
    is missing from the output directory, it is first bootstrapped from the unrevised schedule.
    """
    revised_options = replace(options, revised=True)
    run = Run.start(
        spark, data_dir, output_dir, GAME_INFO_FEEDS, seasons, options=revised_options
    )
    if not run.table("game_info").exists():
        update_game_info(replace(run, options=replace(options, revised=False)))
    update_game_info(run, keep_others=True)
    return run.table("game_info").read()
