"""Tests that full-row comparison covers only possible duplicates or conflicts and loses no rows."""

import pytest

from chaincrew.operators.sieve import split_by_key_filter
from chaincrew.plans.intake.quality import find_faults
from chaincrew.streaming.plays import stream_play_ingest
from tests.builders import make_feed_df, game, write_feeds, play
from tests.support import tuples


@pytest.fixture
def compared(spark, monkeypatch):
    """Record the input row count of each `distinct` or `groupBy` call comparing full play rows."""
    counts, df_class = [], type(spark.range(0))

    def make_spy(method):
        def wrapper(df, *columns):
            if "play_text" in map(str, columns or df.columns):
                counts.append(df.count())
            return method(df, *columns)

        return wrapper

    for name in ("distinct", "groupBy"):
        monkeypatch.setattr(df_class, name, make_spy(getattr(df_class, name)))
    return counts


@pytest.mark.parametrize(("n_words", "most"), [(1, 1000), (1 << 19, 115)])
def test_key_filter_has_no_false_negatives_even_when_saturated(spark, n_words, most):
    df = spark.range(1000).selectExpr("id", "nullif(string(id % 100), '0') AS name")
    key_dfs = df.filter("id < 100").select("id"), df.filter("name IS NULL").select(
        "name"
    )
    candidates, unmatched = (
        tuples(split_df)
        for split_df in split_by_key_filter(df, *key_dfs, n_words=n_words)
    )
    assert (
        sorted(candidates + unmatched) == sorted(tuples(df)) and len(candidates) <= most
    )
    assert all(row_id >= 100 and name for row_id, name in unmatched)


def test_ingest_compares_only_duplicate_and_already_stored_plays(
    spark, tmp_path, compared
):
    feeds_dir = write_feeds(tmp_path / "feeds", plays=map(play, [*range(1000), 7, 7]))
    assert stream_play_ingest(spark, feeds_dir, tmp_path).count() == 1000
    write_feeds(feeds_dir, plays=map(play, [*range(998, 2000), 1500, 999]))
    stored = tuples(stream_play_ingest(spark, feeds_dir, tmp_path), "play_seq")
    assert sorted(stored) == [(n,) for n in range(2000)]
    assert compared == [3, 2]


def test_validation_compares_only_duplicate_and_conflicting_plays(spark, compared):
    bad_plays = [
        play(7),
        play(-1, game_id=9),
        play(-2, offense_play=None),
        play(-3, drive_id=None),
    ]
    plays_df = make_feed_df(spark, "plays", [*map(play, range(1000)), *bad_plays])
    validated_df = find_faults(plays_df, make_feed_df(spark, "games", [game(1)]))
    assert compared == [4]
    assert sorted(tuples(validated_df, "play_seq", "copies", "faults")) == [
        (-3, 1, ["no_drive"]),
        (-2, 1, ["wrong_teams"]),
        (-1, 1, ["unknown_game"]),
        *[(n, 1 + (n == 7), []) for n in range(1000)],
    ]
