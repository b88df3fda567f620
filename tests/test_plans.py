"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from chaincrew.catalog import get_jobs
from chaincrew.operators.joins import skew_safe_join
from chaincrew.operators.sizing import TASK_LIMIT_SETTING
from chaincrew.plans.schedule.games import flag_non_fbs_teams
from chaincrew.sources.tables import Table
from chaincrew.streaming.betting import join_touchdowns_to_quotes
from tests.builders import write_feeds, make_page
from tests.support import assert_matches_sql, settings, tuples

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "50",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("play_features", 0),
        ("team_perspectives", 0),
        ("preferred_line", 1),
        ("special_teams", 1),
        ("profile_play_columns", 1),
        ("frequent_rushers", 1),
        ("situation_cube", 2),
    ],
)
def test_plan_has_single_scan_and_bounded_shuffles(
    spread_out, league_dir, name, shuffles
):
    plan = get_executed_plan(get_jobs()[name](spread_out, league_dir))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") <= shuffles
    assert "EvalPython" not in plan


@pytest.mark.parametrize("name", ["game_efficiency", "season_efficiency"])
def test_only_yard_lines_are_aggregated_by_drive(spread_out, league_dir, name):
    metrics_df = get_jobs()[name](spread_out, league_dir)
    plan = get_executed_plan(metrics_df)
    scans = re.findall(r"ReadSchema: (.*)", plan)
    (drive_scan,) = [scan for scan in scans if "drive_id" in scan]
    assert len(scans) == 2 and not re.search("play_text|play_type|epa", drive_scan)
    drive_aggregates = re.findall(r"Aggregate\(keys=[^\]]*drive_id.*", plan)
    assert drive_aggregates and not any("sum(" in node for node in drive_aggregates)
    assert not re.search("SortAggregate|EvalPython", plan)
    assert "drive_id" not in get_executed_plan(metrics_df.select("season", "epapp"))


def test_pages_with_enough_partitions_are_not_shuffled(spark, tmp_path):
    for page_id in range(spark.sparkContext.defaultParallelism):
        write_feeds(tmp_path, rating_pages=[make_page(page_id, {})])
    for name in ("extract_html_table", "page_sections"):
        assert "Exchange" not in get_executed_plan(get_jobs()[name](spark, tmp_path))


def test_season_metrics_shuffle_drives_once(spread_out, league_dir):
    plan = get_executed_plan(get_jobs()["season_efficiency"](spread_out, league_dir))
    assert len(re.findall("Exchange hashpartitioning.*drive_id", plan)) == 1


def test_quote_join_splits_skewed_time_bucket(spread_out):
    events_df = spread_out.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS game_id",
        "id AS play_seq",
        "id AS line_seq",
        "'x' AS provider",
        "'-3' AS spread",
        "0 AS calendar_week",
        "TIMESTAMP_NTZ '2022-09-03' + make_dt_interval(0, 0, 0, id / 100) AS event_time",
    )
    with settings(spread_out, AGGRESSIVE_SKEW_JOIN_CONF):
        joined_df = join_touchdowns_to_quotes(
            events_df.filter("play_seq = 0"), events_df
        )
        assert len(joined_df.collect()) == 10_019 and "skew=true" in get_executed_plan(
            joined_df
        )


def test_table_reads_prune_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.overwrite(spark.range(3).selectExpr("id AS season", "id"))
    assert re.search(
        r"PartitionFilters: \[season#\w+ IN \(1,2\)",
        get_executed_plan(table.read([1, 2])),
    )


@pytest.mark.parametrize("name", ["opening_script"])
def test_top_n_limit_is_applied_before_shuffle(spread_out, league_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(get_jobs()[name](spread_out, league_dir)),
    )


def test_joins_split_skewed_keys(spread_out):
    games_df = spread_out.range(0, 30_000, numPartitions=8).selectExpr(
        "id",
        "string(if(id % 3 = 0, 0, id % 1000)) AS home_team",
        "string(id) AS away_team",
    )
    teams_df = spread_out.range(1000).selectExpr(
        "string(id) AS team", "'FBS' AS division"
    )
    counts_df = games_df.groupBy("home_team").count()
    aggregated_df = (
        skew_safe_join(games_df, counts_df, "home_team", "left")
        .groupBy("home_team", "id")
        .max("count")
    )
    with settings(spread_out, AGGRESSIVE_SKEW_JOIN_CONF):
        for joined_df in (aggregated_df, flag_non_fbs_teams(games_df, teams_df)):
            assert len(joined_df.collect()) == 30_000
            assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("name", ["drive_summary", "play_call_sequences"])
def test_games_exceeding_task_limit_are_split(spread_out, league_dir, name):
    with settings(spread_out, {TASK_LIMIT_SETTING: "10"}):
        result_df = get_jobs()[name](spread_out, league_dir)
    assert "/blocks-" in get_executed_plan(result_df)
    assert_matches_sql(result_df.toArrow(), get_jobs()[name], league_dir)
