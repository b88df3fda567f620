"""Tests that stream output is unaffected by arrival order, batching, restarts and replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from chaincrew.catalog import get_jobs
from chaincrew.sources.tables import Table
from chaincrew.streaming.betting import (
    stream_preferred_line,
    stream_quotes_after_scores,
)
from chaincrew.streaming.plays import (
    stream_game_sessions,
    stream_offense_windows,
    stream_play_ingest,
)
from chaincrew.streaming.runner import TriggerConfig
from tests.builders import after_kickoff, write_feeds, make_page, play, quote
from tests.support import assert_matches_sql, list_data_files, settings, tuples

STREAMING_JOBS = {
    name: job for name, job in get_jobs().items() if name.startswith("stream_")
}
STREAMED_FEEDS = ("plays", "betting_lines", "rating_pages")
ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)
ONE_SECOND_TRIGGER = TriggerConfig(interval="1 second")


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def interrupted(spark, league, tmp_path_factory):
    """Return a future for each stream's output table after three micro-batches.

    The second batch fails once after writing and is replayed on restart.
    """
    dirs_to_fail = set()

    def fail_once_after(write_fn):
        def wrapper(table, *args):
            write_fn(table, *args)
            output_dir = table.path.rpartition("/")[0]
            if output_dir in dirs_to_fail:
                dirs_to_fail.remove(output_dir)
                raise RuntimeError("lost before the batch was committed")

        return wrapper

    def run_with_restart(job, base_dir):
        feeds_dir = base_dir / "feeds"
        output_dir = str(base_dir / "out")
        batches = [
            {feed: league[feed][n::3] for feed in STREAMED_FEEDS} for n in (1, 2, 0)
        ]
        job(
            spark,
            write_feeds(feeds_dir, team_aliases=league["team_aliases"], **batches[0]),
            output_dir,
        )
        for batch in batches[1:]:
            write_feeds(feeds_dir, **batch)
        dirs_to_fail.add(output_dir)
        with pytest.raises(Exception, match="lost before"):
            job(spark, feeds_dir, output_dir, ONE_FILE_PER_BATCH)
        return job(spark, feeds_dir, output_dir, ONE_FILE_PER_BATCH).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        for method in ("append", "upsert"):
            patch.setattr(Table, method, fail_once_after(getattr(Table, method)))
        return {
            name: pool.submit(run_with_restart, job, tmp_path_factory.mktemp(name))
            for name, job in STREAMING_JOBS.items()
        }


def test_empty_feed_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "plays.parquet").mkdir()
    sessions_df = stream_game_sessions(spark, tmp_path)
    assert (
        sessions_df.columns[:2] == ["game_id", "first_play_at"]
        and sessions_df.count() == 0
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    feeds_dir = write_feeds(tmp_path / "feeds", plays=[play(1)])
    stream_play_ingest(spark, feeds_dir, tmp_path)
    os.utime(
        f"{write_feeds(feeds_dir, plays=[play(1), play(2)])}/plays.parquet/part-001.parquet",
        (1, 1),
    )
    assert tuples(stream_play_ingest(spark, feeds_dir, tmp_path), "play_seq") == [
        (1,),
        (2,),
    ]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    feeds_dir = write_feeds(
        tmp_path / "feeds", betting_lines=[quote(1, "Bovada", "-7")]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_preferred_line, spark, feeds_dir, tmp_path, ONE_SECOND_TRIGGER
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            staging_dir = write_feeds(
                tmp_path / "arrival", betting_lines=[quote(2, "consensus", "-3")]
            )
            subdir = "betting_lines.parquet"
            os.link(
                f"{staging_dir}/{subdir}/part-000.parquet",
                f"{feeds_dir}/{subdir}/part-001.parquet",
            )
            while query.lastProgress["batchId"] < 1 and query.isActive:
                time.sleep(0.1)
            query.processAllAvailable()
        finally:
            query.stop()
    assert tuples(future.result(), "provider", "spread", "n_quotes") == [
        ("consensus", -3, 2)
    ]


def test_late_play_merges_two_sessions(spark, tmp_path):
    def run_batch(*minutes):
        feeds_dir = write_feeds(
            tmp_path / "feeds",
            plays=[play(n, played_at=after_kickoff(n)) for n in minutes],
        )
        return tuples(
            stream_game_sessions(spark, feeds_dir, tmp_path), "n_plays", "first_play_at"
        )

    assert run_batch(0, 15, 45) == [(1, after_kickoff(45)), (2, after_kickoff(0))]
    assert run_batch(30, 15) == [(4, after_kickoff(0))]


def test_late_quote_replaces_null_placeholder(spark, tmp_path):
    def run_batch(**feeds):
        result_df = stream_quotes_after_scores(
            spark, write_feeds(tmp_path / "feeds", **feeds), tmp_path
        )
        return tuples(result_df, "line_seq", "delay_seconds")

    assert run_batch(plays=[play(1, td_play=1, played_at=after_kickoff(3))]) == [
        (None, None)
    ]
    delays = enumerate([0, 0.5, 600, 600.5])
    quotes = [
        quote(n, quoted_at=after_kickoff(3, seconds=delay)) for n, delay in delays
    ]
    assert run_batch(betting_lines=quotes) == [(1, 0), (2, 600)]


def _make_weekly_feeds(week, seq=1):
    """Build one week's feeds: a play and a quote for one game, and one school's rating page."""
    event_time = after_kickoff(days=14 * week, seconds=seq)
    game_fields = {"game_id": week, "week": week}
    return {
        "plays": [
            play(
                seq,
                **game_fields,
                drive_id=seq,
                td_play=1,
                played_at=event_time,
                loaded_at=event_time,
            )
        ],
        "betting_lines": [quote(100 * week + seq, **game_fields, quoted_at=event_time)],
        "rating_pages": [
            make_page(100 * week + seq, {f"School {week}": [(1, "B", "W", "7-0")]})
        ],
    }


@pytest.mark.parametrize("name", sorted(STREAMING_JOBS.keys() - {"stream_play_ingest"}))
def test_batch_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch, name
):
    for week in range(1, 9):
        feeds_dir = write_feeds(tmp_path / "feeds", **_make_weekly_feeds(week))
    STREAMING_JOBS[name](spark, feeds_dir, tmp_path / "out")
    original_files = set(list_data_files(tmp_path / "out"))
    original_read = Table.read
    partition_filters = []

    def spy_read(table, partitions=None):
        partition_filters.append(partitions)
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", spy_read)
    result_df = STREAMING_JOBS[name](
        spark, write_feeds(feeds_dir, **_make_weekly_feeds(4, seq=2)), tmp_path / "out"
    )
    changed_dirs = {
        file.parent for file in original_files ^ set(list_data_files(tmp_path / "out"))
    }
    assert len({partition_dir.name for partition_dir in changed_dirs}) == 1
    assert partition_filters[:-1] and all(
        len(partitions) == 1 for partitions in partition_filters[:-1]
    )
    assert_matches_sql(result_df.toArrow(), STREAMING_JOBS[name], feeds_dir)


@pytest.mark.parametrize("name", ["stream_game_efficiency", "stream_preferred_line"])
def test_week_change_does_not_duplicate_game(spark, tmp_path, name):
    for week in (5, 2):
        feeds = {
            "plays": [play(week, week=week, drive_id=week)],
            "betting_lines": [quote(week, week=week)],
        }
        result_df = STREAMING_JOBS[name](
            spark, write_feeds(tmp_path / "feeds", **feeds), tmp_path / "out"
        )
    assert_matches_sql(result_df.toArrow(), STREAMING_JOBS[name], tmp_path / "feeds")


@pytest.mark.parametrize(
    "name",
    ["stream_game_sessions", "stream_offense_windows", "stream_quotes_after_scores"],
)
def test_game_can_span_weekly_partitions(spark, tmp_path, name):
    for seq, minutes in enumerate((-4, 4)):
        event_time = after_kickoff(minutes, days=3, hours=5)
        feeds = {
            "plays": [play(seq, td_play=1, played_at=event_time)],
            "betting_lines": [quote(seq, quoted_at=event_time)],
        }
        result_df = STREAMING_JOBS[name](
            spark, write_feeds(tmp_path / "feeds", **feeds), tmp_path / "out"
        )
    assert len({file.parent.name for file in list_data_files(tmp_path / "out")}) == 2
    assert_matches_sql(result_df.toArrow(), STREAMING_JOBS[name], tmp_path / "feeds")


def test_windows_expand_once_and_new_partitions_skip_join(spark, tmp_path, monkeypatch):
    original_upsert = Table.upsert
    operator_counts = []

    def spy_upsert(table, changes, *args):
        plan = changes._jdf.queryExecution().optimizedPlan().toString()
        operator_counts.append((plan.count("Expand ["), plan.count("Join ")))
        original_upsert(table, changes, *args)

    monkeypatch.setattr(Table, "upsert", spy_upsert)
    for seq, days in enumerate((0, 14, 0)):
        feeds_dir = write_feeds(
            tmp_path / "feeds", plays=[play(seq, played_at=after_kickoff(days=days))]
        )
        stream_offense_windows(spark, feeds_dir, tmp_path / "out")
    assert operator_counts == [(1, 0), (1, 0), (1, 1)]


def test_windows_across_week_boundary_handle_late_data_edge_cases(spark, tmp_path):
    def make_boundary_play(seq, minutes, **overrides):
        return play(
            seq,
            played_at=after_kickoff(minutes, days=3, hours=5),
            **{"yards_gained": seq} | overrides,
        )

    batches = [
        [
            make_boundary_play(1, -4),
            make_boundary_play(2, 4),
            make_boundary_play(2, 4),
            make_boundary_play(1, -4, game_id=2),
        ],
        [make_boundary_play(3, -120, yards_gained=None, epa=float("nan")), play(4)],
        [
            make_boundary_play(5, 120, epa=None),
            make_boundary_play(6, 0, offense_play=None),
        ],
        [],
        [
            make_boundary_play(1, -4),
            make_boundary_play(7, -30),
            make_boundary_play(8, 20),
            make_boundary_play(9, 7 * 24 * 60),
        ],
    ]
    for plays in batches:
        feeds_dir = write_feeds(tmp_path / "feeds", plays=plays)
        result_df = stream_offense_windows(spark, feeds_dir, tmp_path / "out")
        assert_matches_sql(result_df.toArrow(), stream_offense_windows, feeds_dir)
