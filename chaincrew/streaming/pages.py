"""Streaming jobs for the rating pages."""

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.expressions import named
from chaincrew.functions.numbers import extract_first_number
from chaincrew.plans.intake.names import resolve_aliases
from chaincrew.plans.pages.sections import RATINGS, cell, extract_section_rows
from chaincrew.sources.feeds import read_feed, stream_feed
from chaincrew.sources.tables import Table
from chaincrew.sources.workspace import resolve_output_dir
from chaincrew.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    empty_like,
    run_stream,
    with_materialized_batch,
    read_or_empty,
)

# Hash buckets per season. A batch reads and writes only the buckets that contain its teams.
N_BUCKETS = 32
_BUCKET_EXPR = f"bigint(season) * {N_BUCKETS} + pmod(xxhash64(team), {N_BUCKETS})"


def page_totals(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate game results and ratings by page, season and team."""
    games = extract_section_rows(pages.filter(f"kind = '{RATINGS}'"))
    games = games.filter(f"team IS NOT NULL AND {cell(3)} IN ('W', 'L', 'T')")
    ratings = games.select(
        "page_id",
        "season",
        "team",
        *named(result=cell(3)),
        extract_first_number(cell(7)).alias("rating"),
    )
    return (
        resolve_aliases(ratings, "team", aliases)
        .groupBy("page_id", "season", "team", *named(shelf=_BUCKET_EXPR))
        .agg(
            *named(
                n_games="count(*)",
                wins="count_if(result = 'W')",
                n_rated="count(rating)",
                total_rating="sum(rating)",
                best_rating="max(rating)",
            )
        )
    )


def merge_page_totals(totals: DataFrame) -> DataFrame:
    """Merge per-page totals into one summary per team and season."""
    return totals.groupBy("season", "team", "shelf").agg(
        *named(
            n_games="sum(n_games)",
            wins="sum(wins)",
            n_rated="sum(n_rated)",
            mean_rating="try_divide(sum(total_rating), sum(n_rated))",
            best_rating="max(best_rating)",
        )
    )


@job
def stream_rating_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Parse rating pages as they arrive and update each team's season summary.

    Totals are stored per page, so replaying a page is idempotent.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    totals_table, ratings_table = (
        Table.named(spark, base_dir, name, "shelf")
        for name in ("page_totals", "live_ratings")
    )
    aliases = read_feed(spark, data_dir, "team_aliases")

    def process_batch(batch_totals: DataFrame) -> None:
        totals_table.append_missing(batch_totals, ["page_id", "team"])
        buckets = totals_table.partitions_of(batch_totals)
        affected_totals = totals_table.read(buckets).join(
            batch_totals, ["season", "team"], "left_semi"
        )
        ratings_table.upsert(
            merge_page_totals(affected_totals), ["season", "team"], buckets
        )

    pages = stream_feed(spark, data_dir, "rating_pages", pace.batch_bytes)
    handler = with_materialized_batch(spark, process_batch)
    run_stream(
        pages,
        ratings_table,
        lambda batch: handler(page_totals(batch, aliases)),
        "append",
        pace,
    )
    return read_or_empty(
        ratings_table, merge_page_totals(page_totals(empty_like(pages), aliases))
    ).drop("shelf")
