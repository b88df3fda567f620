"""Tests for incremental loads: each file is validated, read once and updates only affected data."""

import os
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chaincrew.catalog import get_jobs
from chaincrew.plans.deliveries import absorb_deliveries
from chaincrew.sources.feeds import FeedError
from chaincrew.sources.tables import Table
from tests.builders import make_arrow_table, game, write_feeds, play, teams
from tests.support import tuples

# Two regular games per season, plus a bowl in 2018 and 2020. game_id = 10 * season + game number.
GAMES = [
    game(10 * year + n, season=year, week=n)
    for year in range(2018, 2023)
    for n in (1, 2)
]
GAMES += [
    game(10 * year + 3, season=year, season_type="postseason") for year in (2018, 2020)
]
GAMES += [game(20229, week=9)]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def make_plays_for_games(*games):
    return [
        play(
            n,
            game_id=game_row["game_id"],
            year=game_row["season"],
            week=game_row["week"],
            drive_id=n // 2,
        )
        | {
            "offense_play": offense,
            "defense_play": defense,
            "epa": n / (game_row["game_id"] % 97 + 1),
        }
        | {"drive_start_yards_to_goal": 90 - n, "drive_end_yards_to_goal": 10}
        for game_row in games
        for n, (offense, defense) in enumerate(["AB", "AB", "BA", "BA"], 2)
    ]


def overwrite_preserving_metadata(path, content):
    """Overwrite a file with same-size content, preserve its timestamps and return the old bytes."""
    original_content = path.read_bytes()
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    return original_content


def corrupt_row_data(path):
    """Zero out a Parquet file's row data but keep its footer, so that only a row scan fails."""
    content = path.read_bytes()
    footer_start = len(content) - 8 - pq.read_metadata(path).serialized_size
    return overwrite_preserving_metadata(
        path, content[:4] + bytes(footer_start - 4) + content[footer_start:]
    )


@pytest.mark.parametrize("name", ["preseason_stats", "absorb_deliveries"])
def test_missing_epa_column_fails_before_writing_output(spark, tmp_path, name):
    feeds_dir = write_feeds(tmp_path / "feeds", plays=[play(1)])
    plays_without_epa = make_arrow_table("plays", [play(2)]).drop_columns("epa")
    pq.write_table(plays_without_epa, Path(feeds_dir, "plays.parquet/late.parquet"))
    with pytest.raises(FeedError, match=r"plays lacks epa in .*/late.parquet"):
        get_jobs()[name](spark, feeds_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()
