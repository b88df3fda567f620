"""Tests for input feeds, table storage and the shared checkpoint directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from chaincrew.plans.betting.lines import read_lines
from chaincrew.plans.intake.landing import read_games, read_plays
from chaincrew.plans.intake.quality import profile_play_columns, validate_plays
from chaincrew.plans.playbook.drives import (
    NESTED_PLAY_FIELDS,
    flatten_games,
    nest_drives,
)
from chaincrew.sources.feeds import fingerprint, load_usage
from chaincrew.sources.page_files import read_page_files
from chaincrew.sources.schemas import RATING_PAGES
from chaincrew.sources.tables import Table
from chaincrew.sources.workspace import (
    delete_intermediates,
    materialize,
    get_checkpoint_dir,
)
from tests.builders import (
    make_arrow_table,
    after_kickoff,
    game,
    write_feeds,
    play,
    quote,
)
from tests.support import list_data_files, records, tuples

# Synthetic strings that exercise quoting, escaping and encoding in text formats.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "a\r\nb",
    "a\rb",
    '"',
    '""',
    '\\"',
    "a,b",
    "\0",
    "#",
    "NULL",
    "é😀",
]


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "table"))
    seeded_table.overwrite(
        _create_df(spark, (2020, "a", 1), (2021, "b", 2), (2022, None, 3))
    )
    return seeded_table


def _create_df(spark, *rows):
    return spark.createDataFrame(list(rows), "season int, name string, value int")


def test_empty_table_preserves_columns(spark, table):
    result_df = table.overwrite(_create_df(spark))
    assert (result_df.columns, result_df.count()) == (["season", "name", "value"], 0)


def test_replace_partitions_clears_partitions_without_new_rows(spark, table):
    original_files = list_data_files(f"{table.path}/season=2020")
    table.replace_partitions(_create_df(spark, (2021, "c", 4)), [2021, 2022, 2023])
    assert tuples(table.read()) == [(2020, "a", 1), (2021, "c", 4)]
    assert list_data_files(f"{table.path}/season=2020") == original_files


def test_failed_partition_replacement_leaves_table_readable(table):
    original_rows = tuples(table.read())
    failing_expr = "if(value < 3, 0, raise_error('stop')) AS value"
    failing_df = table.read().selectExpr("season", "name", failing_expr)
    with pytest.raises(Exception, match="stop"):
        table.replace_partitions(failing_df, [2020, 2021, 2022])
    assert tuples(table.read()) == original_rows


@pytest.fixture
def stop_in_the_swap(monkeypatch):
    """Simulate a write crashing between deleting a partition and renaming its replacement."""

    def simulate_crash(table, *_):
        monkeypatch.undo()
        shutil.rmtree(f"{table.path}/season=2021")
        raise KeyboardInterrupt

    def run_interrupted(write_fn):
        monkeypatch.setattr(Table, "_put_in_place", simulate_crash)
        with pytest.raises(KeyboardInterrupt):
            write_fn()

    return run_interrupted


@pytest.mark.parametrize("next_write", ["upsert", "append", "replace", "overwrite"])
def test_crash_between_delete_and_rename_loses_no_partitions(
    spark, table, stop_in_the_swap, next_write
):
    table.stamp_partitions({2020: "done", 2021: "done"})
    doubled_df = table.read([2021]).selectExpr("season", "name", "2 * value AS value")
    stop_in_the_swap(lambda: table.replace_partitions(doubled_df, [2021, 2022]))
    expected = [(2020, "a", 1), (2021, "b", 4)]
    assert (
        tuples(table.read()) == expected
        and tuples(table.read([2021, 2022])) == expected[1:]
    )
    assert table.stamps() == {2020: "done"} and 2021 in table.stored_partitions()

    new_df = _create_df(spark, (2023, "d", 8))
    write_fns = {
        "upsert": lambda: table.upsert(new_df, ["name"], [2021, 2023]),
        "append": lambda: table.append_missing(new_df, ["name"]),
        "replace": lambda: table.replace_partitions(new_df, [2023]),
        "overwrite": lambda: table.overwrite(table.read().union(new_df)),
    }
    write_fns[next_write]()
    parquet_df = spark.read.parquet(table.path).select("season", "name", "value")
    assert tuples(table.read()) == tuples(parquet_df) == [*expected, (2023, "d", 8)]


def test_read_after_interrupted_overwrite_returns_new_data(
    spark, table, stop_in_the_swap
):
    stop_in_the_swap(
        lambda: table.overwrite(spark.sql("SELECT 0.5D AS share, 2019 AS season"))
    )
    assert table.exists() and records(table.read()) == [{"share": 0.5, "season": 2019}]


def test_writes_clean_up_staging_directories(spark, table):
    table.replace_partitions(_create_df(spark, (2021, "c", 4)), [2021])
    with pytest.raises(Exception, match="stop"):
        table.overwrite(table.read().filter("raise_error('stop')"))
    assert not list(Path(table.path).glob("_incoming*"))


def test_upsert_moves_rows_and_matches_null_keys(spark, table):
    for _ in range(2):
        table.upsert(_create_df(spark, (2021, None, 7), (2023, "d", 8)), ["name"])
        actual = tuples(table.read(), "season", "value")
        assert actual == [(2020, 1), (2021, 2), (2021, 7), (2023, 8)]


def test_write_invalidates_stale_completion_markers(spark, table):
    partitions = (None, 2020, 2021)
    for partition in partitions:
        table.stamp("done", partition)
    table.replace_partitions(_create_df(spark, (2021, "c", 4)), [2021])
    assert [table.has_stamp("done", partition) for partition in partitions] == [
        False,
        True,
        False,
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_deletes_only_intermediate_results(spark):
    numbers_df = materialize(
        spark.range(3).selectExpr("id", "2022 AS season"), "discarded"
    )
    table_df = Table.named(spark, None, "trial").overwrite(numbers_df)
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    assert list(checkpoint_dir.glob("*/discarded-*"))
    delete_intermediates(spark)
    assert not list(checkpoint_dir.glob("*/discarded-*")) and table_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_fingerprint_changes_with_files_and_parameters(spark, tmp_path):
    feeds_dir = write_feeds(tmp_path, games=[game(1)])
    original = fingerprint(spark, feeds_dir, ["games"])
    assert (
        fingerprint(spark, feeds_dir, ["games"])
        == original
        != fingerprint(spark, feeds_dir, ["games"], 1)
    )
    assert (
        fingerprint(spark, write_feeds(tmp_path, games=[game(2)]), ["games"])
        != original
    )


def test_new_feed_columns_pass_through(spark, tmp_path):
    for feed, row in (
        ("returning_usage", {"season": 2022, "team": "A"}),
        ("plays", play(1)),
    ):
        extended_table = make_arrow_table(feed, [row]).append_column(
            "kicking_usage", pa.array([0.5])
        )
        pq.write_table(extended_table, tmp_path / f"{feed}.parquet")
    assert tuples(load_usage(spark, tmp_path), "kicking_usage") == [(0.5,)]
    profiles = tuples(
        profile_play_columns(spark, tmp_path), "column_name", "strict_sum"
    )
    assert ("kicking_usage", 0.5) in profiles


def test_reads_html_files_as_feed_rows(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name in ("2022-gr.html", "old/2008-gs-east.html", "index.html", "2022-gr.txt"):
        (tmp_path / name).write_bytes(f"<p>é\r\n{name}".encode())
    pages_df = read_page_files(spark, str(tmp_path))
    assert dict(pages_df.dtypes) == RATING_PAGES
    assert tuples(pages_df, "season", "kind", "html") == [
        (2008, "gs", "<p>é\r\nold/2008-gs-east.html"),
        (2022, "gr", "<p>é\r\n2022-gr.html"),
    ]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    games = [
        game(2**62 + n, venue=text, notes=text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    feeds_dir = write_feeds(
        tmp_path,
        games=[*games, game(1, season_type="postseason"), game(2, season=2013)],
    )
    result_df = read_games(
        spark, feeds_dir, seasons=[2022, 2030], season_type="regular"
    )
    assert (
        records(result_df.orderBy("game_id"))
        == make_arrow_table("games", games).to_pylist()
    )


def test_json_round_trip_preserves_values(spark, tmp_path):
    plays = [
        play(
            2**62 + n,
            play_text=text,
            played_at=after_kickoff(microseconds=n),
            epa=n / 7,
        )
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    plays[0]["sharp_rerun"] = float("-inf")
    result_df = read_plays(spark, write_feeds(tmp_path, plays=plays)).drop("season")
    assert (
        records(result_df.orderBy("play_seq"))
        == make_arrow_table("plays", plays).to_pylist()
    )


@pytest.mark.parametrize(
    ("job", "feed", "row"), [(read_plays, "plays", play), (read_games, "games", game)]
)
def test_landing_files_are_compressed(spark, tmp_path, job, feed, row):
    feeds_dir = write_feeds(tmp_path, **{feed: [row(n) for n in range(5000)]})
    assert job(spark, feeds_dir, f"{tmp_path}/out").count() == 5000
    landing_files = Path(tmp_path, "out/landed", feed).rglob("part-*")
    assert 0 < sum(file.stat().st_size for file in landing_files) < 20 * 5000


def test_malformed_quotes_are_quarantined_with_raw_values(spark, tmp_path):
    quotes = [
        quote(1),
        quote(2, spread="PK"),
        quote(3, spread=None),
        quote(4, over_under="61,5"),
    ]
    read_lines(spark, write_feeds(tmp_path, betting_lines=quotes), f"{tmp_path}/out")
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine/betting_lines")
    actual = tuples(quarantined_df, "line_seq", "spread", "over_under")
    assert actual == [(2, "PK", None), (4, "-3", "61,5")]


def test_every_play_is_either_clean_or_quarantined(spark, tmp_path):
    plays = [play(1), play(1), play(2, drive_id=None, week=5), play(3, game_id=9)]
    validate_plays(
        spark, write_feeds(tmp_path, plays=plays, games=[game(1)]), f"{tmp_path}/out"
    )
    clean_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/out/checked_plays/verdict={verdict}")
        for verdict in ("clean", "quarantine")
    )
    assert tuples(clean_df, "play_seq", "copies", "play_type") == [(1, 2, "Rush")]
    faults = dict(tuples(quarantined_df, "play_seq", "faults"))
    assert faults == {2: ["no_drive", "wrong_week"], 3: ["unknown_game"]}
    assert Path(tmp_path, "out/checked_plays/verdict=clean/year=2022").is_dir()


def test_quarantined_play_passes_validation_after_game_arrives(spark, tmp_path):
    feeds_dir = write_feeds(tmp_path, plays=[play(1)])
    assert tuples(validate_plays(spark, feeds_dir, tmp_path), "is_clean") == [(False,)]
    write_feeds(feeds_dir, games=[game(1)])
    assert tuples(validate_plays(spark, feeds_dir, tmp_path), "is_clean") == [(True,)]


def test_nested_games_flatten_without_loss(spark, league, league_dir):
    fields = ("game_id", "drive_id", *NESTED_PLAY_FIELDS)
    flattened_rows = tuples(flatten_games(nest_drives(spark, league_dir)))
    assert len(flattened_rows) == len(set(flattened_rows))
    assert set(flattened_rows) == {
        tuple(row[name] for name in fields) for row in league["plays"]
    }
