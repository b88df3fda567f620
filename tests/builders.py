"""Builders for small test feeds. All schools, players and results are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chaincrew.sources.feeds import clean_plays
from chaincrew.sources.schemas import FEEDS, to_ddl

KICKOFF = datetime(2022, 9, 3, 19)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def after_kickoff(minutes=0.0, **kwargs):
    """Return a timestamp offset from the default kickoff time."""
    return KICKOFF + timedelta(minutes=minutes, **kwargs)


def game(game_id, home="A", away="B", score=(None, None), **columns):
    return {
        "game_id": game_id,
        "season": 2022,
        "week": 1,
        "season_type": "regular",
        "start_date": f"{KICKOFF.isoformat()}.000Z",
        "home_id": 1,
        "away_id": 2,
        "home_team": home,
        "away_team": away,
        "home_points": score[0],
        "away_points": score[1],
        **columns,
    }


def make_revision(revision_id, minutes, row):
    return {"revision_id": revision_id, "fetched_at": after_kickoff(minutes), **row}


def quote(line_seq, provider="consensus", spread="-3", **columns):
    return {
        "line_seq": line_seq,
        "game_id": 1,
        "season": 2022,
        "week": 1,
        "season_type": "regular",
        "provider": provider,
        "spread": spread,
        **columns,
    }


def play(play_seq, kind="rush", **columns):
    flags = ("fumble_vec", "firstd_by_yards", "td_play", "turnover", "penalty_flag")
    return {
        "game_id": 1,
        "play_seq": play_seq,
        "drive_id": 1,
        "year": 2022,
        "week": 1,
        "offense_play": "A",
        "defense_play": "B",
        "period": 1,
        "down": 1,
        "distance": 10,
        "yards_to_goal": 75,
        "yards_gained": 0,
        "score_diff": 0,
        "play_type": kind.title(),
        "play_text": "",
        **{name: int(kind == name) for name in ("rush", "pass", "punt")},
        "kickoff_play": int(kind == "kickoff"),
        **dict.fromkeys(flags, 0),
        "epa": 0.0,
        "loaded_at": after_kickoff(30),
        **columns,
    }


def teams(*names, division="FBS"):
    return [
        {"team": name, "team_id": i, "division": division}
        for i, name in enumerate(names)
    ]


def make_page(page_id, sections, kind="gr", season=2022):
    """Build a rating page record from {school: [cells of a game row, ...]}."""
    title = "Game Ratings" if kind == "gr" else "Game Splits"
    markup = []
    for school, rows in sections.items():
        markup.append(f"<tr><td colspan=21>{school} {season} {title}</td></tr>")
        for cells in [("Wk", "Opponent", "R", "Final"), *rows]:
            markup.append(f"<tr>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr>")
    html = f"<html><table>{''.join(markup)}</table></html>"
    return {"page_id": page_id, "season": season, "kind": kind, "html": html}


def make_arrow_table(feed, rows):
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in FEEDS[feed].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_feed_df(spark, feed, rows):
    """Create a DataFrame from rows using the feed's schema."""
    return spark.createDataFrame(make_arrow_table(feed, rows), to_ddl(FEEDS[feed]))


def make_plays_df(spark, rows):
    """Create the cleaned plays DataFrame that the transformations expect."""
    return clean_plays(make_feed_df(spark, "plays", rows))


def write_feeds(data_dir, **feeds):
    """Append a file to each given feed, create any missing feeds empty, and return the path."""
    for feed in FEEDS:
        path = Path(data_dir, f"{feed}.parquet")
        if feed in feeds or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            file = path / f"part-{len(list(path.iterdir())):03d}.parquet"
            pq.write_table(make_arrow_table(feed, feeds.get(feed, [])), file)
    return str(data_dir)
