"""Replay plays and quotes in arrival order and snapshot the products after each delivery batch."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.expressions import named
from chaincrew.plans.efficiency.game_stats import IS_GAME_ROW
from chaincrew.plans.efficiency.preseason import TEAM_SEASON_KEYS
from chaincrew.plans.refresh import PLAY_PRODUCTS, feeds_of, publish
from chaincrew.plans.upkeep import Run
from chaincrew.session import run_concurrently
from chaincrew.settings import RIDGE_PENALTY, SEASONS
from chaincrew.sources.feeds import get_feed_path, compute_fingerprint, read_feed
from chaincrew.sources.tables import Table

BATCH_START_DATES = (date(2021, 11, 1), date(2022, 10, 1))
# The arrival timestamp column of each replayed feed.
ARRIVAL_TIME_COLUMNS = {"plays": "loaded_at", "betting_lines": "quoted_at"}


def filter_delivery_batch(
    df: DataFrame, arrival_col: str, dates: Sequence[date], batch_id: int
) -> DataFrame:
    """Return the rows in a delivery batch, numbered from 1.

    Each date starts a new batch. Rows with a null arrival time belong to the first batch.
    """
    boundaries = [f"TIMESTAMP_NTZ '{day.isoformat()}'" for day in sorted(dates)]
    if batch_id > 1:
        df = df.filter(f"{arrival_col} >= {boundaries[batch_id - 2]}")
    if batch_id <= len(boundaries):
        df = df.filter(
            f"{arrival_col} < {boundaries[batch_id - 1]} OR {arrival_col} IS NULL"
        )
    return df


def build_team_status(products: dict[str, DataFrame]) -> DataFrame:
    """Summarize the current state of the four products per team-season in ``preseason_stats``."""
    games_with_spread = products["game_info"].filter("spread IS NOT NULL")
    team_expr = "explode(array_distinct(array(home_team, away_team))) AS team"
    summary_specs = [
        (games_with_spread.selectExpr("season", team_expr), {"n_lined": "count(*)"}),
        (
            products["game_stats"],
            {
                "n_plays": f"bigint(sum(n_off) FILTER (WHERE {IS_GAME_ROW}))",
                "prior_plays": f"max(n_off) FILTER (WHERE NOT {IS_GAME_ROW})",
            },
        ),
        (
            products["opp_adj"],
            {"rating_week": "max(week)"}
            | {
                name: f"max_by({name}, week)" for name in ("offense_epa", "defense_epa")
            },
        ),
    ]
    status = reduce(
        lambda acc, summary: acc.join(summary, TEAM_SEASON_KEYS, "left"),
        [
            df.groupBy(*TEAM_SEASON_KEYS).agg(*named(**agg_exprs))
            for df, agg_exprs in summary_specs
        ],
        products["preseason_stats"].select(
            *TEAM_SEASON_KEYS, "last_season_epapp_offense"
        ),
    )
    return status.fillna(0, ["n_lined", "n_plays"]).select(
        *TEAM_SEASON_KEYS,
        *("n_lined", "n_plays", "prior_plays", "last_season_epapp_offense"),
        *("rating_week", "offense_epa", "defense_epa"),
    )


def _write_delivery_batch(
    table: Table, df: DataFrame, batch_id: int, fingerprint: str
) -> None:
    """Idempotently write ``df`` as the table's latest batch, dropping any later partitions."""
    if table.stamps() == dict.fromkeys(range(1, batch_id + 1), fingerprint):
        return
    df = df.selectExpr(f"{batch_id} AS delivery", "*")
    if batch_id == 1:
        table.overwrite(df)
    else:
        later_batch_ids = [
            partition for partition in table.stamps() if partition > batch_id
        ]
        table.replace_partitions(df, [batch_id, *later_batch_ids])
    table.stamp(fingerprint, batch_id)


@job
def absorb_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
    penalty: float = RIDGE_PENALTY,
    dates: Sequence[date] = BATCH_START_DATES,
) -> DataFrame:
    """Ingest plays and quotes in arrival order and report on the products after each batch.

    Each batch is written as new files in the ``landing`` subdirectory. Only those files are then
    read, and only the seasons they can affect are rewritten. A restart resumes from the first batch
    without a report. If the feeds have changed, the replay starts from the beginning.
    """
    feeds = feeds_of(PLAY_PRODUCTS)
    full_run = Run.start(spark, data_dir, output_dir, feeds, seasons, penalty)
    base_dir = full_run.output_dir
    landing_dir = f"{full_run.output_dir}/landing"
    fingerprint = compute_fingerprint(
        full_run.states(*full_run.landed), sorted(seasons), penalty, sorted(dates)
    )
    report = Table.named(spark, base_dir, "delivery_report", "delivery")

    def land_batch(feed: str, batch_id: int) -> None:
        df = filter_delivery_batch(
            read_feed(spark, data_dir, feed),
            ARRIVAL_TIME_COLUMNS[feed],
            dates,
            batch_id,
        )
        _write_delivery_batch(
            Table(spark, get_feed_path(landing_dir, feed), "delivery"),
            df,
            batch_id,
            fingerprint,
        )

    for batch_id in range(1, len(dates) + 2):
        if not report.has_stamp(fingerprint, batch_id):
            run_concurrently(
                spark,
                [partial(land_batch, feed, batch_id) for feed in ARRIVAL_TIME_COLUMNS],
            )
            run = Run.start(
                spark,
                data_dir,
                base_dir,
                feeds,
                seasons,
                penalty,
                landing_dir=landing_dir,
            )
            run.steady_digests = full_run.steady_digests
            _write_delivery_batch(
                report,
                build_team_status(publish(run, PLAY_PRODUCTS)),
                batch_id,
                fingerprint,
            )
    return report.read()
