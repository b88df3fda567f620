"""Generate a small synthetic league whose feeds are as dirty as their data contracts allow.

The data is skewed: one school plays a third of the games, and one game has a third of the quotes
and revisions. Nullable columns contain nulls, rows are duplicated, and the malformed values are
also synthetic.
"""

import random
from datetime import datetime, timedelta

from tests.builders import game, make_page, play, quote, teams

HUB = "Hub State"
FBS_SCHOOLS = [
    HUB,
    "UCLA",
    "Élan A&M",
    "élan a&m",
    "St. O'Neil (N)",
    "Zed: 2nd",
    "𝔘 Tech",
    "Ｕ Poly",
]
NON_FBS_SCHOOLS = ["Louisiana Monroe", "Minor", "Unlisted"]
SCHOOLS = FBS_SCHOOLS + NON_FBS_SCHOOLS
SEASONS = (2008, 2014, 2020, 2021, 2022, 2023)
NAN = float("nan")

_ALIASES = {"HUB": HUB, "Old Hub": "HUB", "ULM": "UL Monroe"}
_GAME_IDS = ("game_id", "season", "week", "season_type")
_GAME_KEYS = (*_GAME_IDS, "home_id", "away_id", "home_team", "away_team")


def build_league(seed=7):
    """Generate all ten feeds as lists of rows, keyed by feed name."""
    rng = random.Random(seed)
    games = [
        _make_game(rng, game_id)
        for game_id in rng.sample(range(2**53, 2**53 + 999), 150)
    ]
    all_games = games + [_make_game(rng, 5)]
    team_rows = teams(*SCHOOLS[:-1])
    return {
        "games": games,
        "game_revisions": _make_revisions(rng, all_games),
        "betting_lines": _make_quotes(rng, all_games),
        "plays": _make_plays(rng, all_games),
        "teams": [
            row if row["team"] in FBS_SCHOOLS else {**row, "division": None}
            for row in team_rows
        ],
        "team_aliases": [
            {"alias": alias, "canonical": name} for alias, name in _ALIASES.items()
        ],
        "returning_usage": _usage(rng),
        "team_talent": _talent(rng),
        "rating_pages": _make_pages(rng, games),
        "rating_history": _make_history(rng, all_games),
    }


def _inject_nulls(rng, row, required_cols, null_rate):
    return {
        k: v if k in required_cols or rng.random() > null_rate else None
        for k, v in row.items()
    }


def _inject_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _make_kickoff(row):
    """Return a kickoff near a daylight saving transition, using few dates so games share them."""
    month, day = (3, 8) if row["week"] < 3 else (11, 1)
    return datetime(row["season"], month, day + row["game_id"] % 7, row["game_id"] % 11)


def _make_game(rng, game_id):
    sides = [HUB if rng.random() < 0.3 else rng.choice(SCHOOLS), rng.choice(SCHOOLS)]
    row = game(
        game_id,
        *rng.sample(sides, 2),
        score=rng.choices([0, 7, 10, 21, 35], k=2),
        season=rng.choice(SEASONS),
        week=rng.choice([0, 1, 2, 3, 5, 12, 14]),
        season_type=rng.choice(["regular"] * 7 + ["postseason", "spring"]),
        neutral_site=rng.random() < 0.2,
        conference_game=rng.random() < 0.9,
        venue=rng.choice(["Bowl", "", " Park "]),
        notes=rng.choice(["", 'a "b", c\\\r\nd', "NULL"]),
    )
    for side in ("home", "away"):
        row[f"{side}_conference"] = rng.choice(["East"] * 5 + ["east"])
        row[f"{side}_pregame_elo"] = rng.randrange(1400, 1600, 20)
    row["start_date"] = _make_kickoff(row).isoformat() + rng.choice(
        ["Z", ".000Z", ".250Z"]
    )
    if rng.random() < 0.05:
        row["start_date"] = rng.choice(["TBD", "2022-02-30T00:00:00Z"])
    return _inject_nulls(rng, row, _GAME_KEYS, 0.06)


def _pick_skewed_game(rng, games):
    return games[0] if rng.random() < 0.33 else rng.choice(games)


def _make_revisions(rng, games):
    rows = []
    for revision_id in range(60):
        base = _pick_skewed_game(rng, games[-25:])
        revised = rng.choice(
            [base, {**base, "venue": None}, _make_game(rng, base["game_id"])]
        )
        fetched_at = datetime(2024, 1, rng.randint(1, 5))
        rows.append({"revision_id": revision_id, "fetched_at": fetched_at, **revised})
    return _inject_duplicates(rng, rows)


def _make_quotes(rng, games):
    spreads = [
        "-3",
        " -3 ",
        "+7",
        "0",
        "-0",
        ".5",
        "-10.50",
        "14",
        "PK",
        "NaN",
        "1e1",
        "7\n",
        "",
    ]
    providers = ["consensus", "Consensus", "Bovada", "Caesars", "Zé Odds", *"abcdef"]
    rows = []
    for _ in range(500):
        base = _pick_skewed_game(rng, games)
        row = quote(
            0,
            rng.choice(providers),
            rng.choice(spreads),
            **{name: base[name] for name in _GAME_IDS},
            over_under=rng.choice(["28", "31.5", "42", "61,5"]),
            home_score=rng.choice([base["home_points"], 3]),
            away_score=base["away_points"],
            quoted_at=_make_kickoff(base) + timedelta(minutes=5 * rng.randint(-30, 20)),
        )
        row["week"] += rng.random() < 0.05
        rows.append(_inject_nulls(rng, row, _GAME_IDS, 0.05))
    return [
        {**row, "line_seq": seq}
        for seq, row in enumerate(_inject_duplicates(rng, rows))
    ]


def _make_plays(rng, games):
    play_types = ["rush"] * 5 + ["pass"] * 5
    play_types += ["punt", "kickoff", "field goal good", "field goal missed"]
    rows = []
    for base in games[:-8] + games[-1:]:
        played_at = _make_kickoff(base)
        for seq in rng.sample(range(1, 66), 60):
            offense, defense = [base["home_team"], base["away_team"]][
                :: 1 if seq // 6 % 2 else -1
            ]
            played_at += timedelta(
                seconds=rng.choice([0, 0.5, 60, 60, 300, 300, 900, 901])
            )
            row = play(
                seq,
                rng.choice(play_types),
                game_id=base["game_id"],
                drive_id=seq // 6 + 20 * (base["game_id"] % 50),
                year=base["season"],
                week=base["week"] + (rng.random() < 0.02),
                offense_play=offense,
                defense_play=rng.choice([defense] * 30 + ["HUB", "ULM"]),
                **_make_situation(rng),
                played_at=played_at,
                loaded_at=played_at
                + timedelta(seconds=rng.choice([-0.5, 30, 3600, 3600.5])),
            )
            row["pass"] |= rng.random() < 0.02
            required_cols = ("game_id", "play_seq", "year", "week", "loaded_at")
            rows.append(_inject_nulls(rng, row, required_cols, 0.004))
    return _inject_duplicates(rng, rows) + rows[:1] * 300


def _make_situation(rng):
    flags = ("fumble_vec", "firstd_by_yards", "td_play", "turnover", "penalty_flag")
    return {
        "period": rng.randint(0, 5),
        "down": rng.choice([1, 1, 2, 3, 4, 4, 5]),
        "distance": rng.choice([-1, 1, 3, 4, 7, 10, 90, 110]),
        "yards_to_goal": rng.randint(-5, 104),
        "yards_gained": rng.choice([-2, 0, 3, 5, 7, 10, 63, 120]),
        "score_diff": rng.choice([0, 0, 0, 7, -7, 22, -23, 44]),
        "play_text": rng.choice(["A", "B", "É", ""])
        + rng.choice([" runs for 2", " broke free"]),
        **{flag: int(rng.random() < 0.1) for flag in flags},
        "epa": NAN if rng.random() < 0.03 else rng.randint(-256, 300) / 64,
        "fg_make_prob": rng.choice([0.25, 0.5, 0.875, 1.0, 1.5, NAN]),
        "sharp_rerun": rng.choice([80.0, 110.5, NAN]),
        "drive_start_yards_to_goal": rng.randint(50, 80),
        "drive_end_yards_to_goal": rng.randint(0, 60),
        "drive_result": rng.choice(["TD", "FG", "PUNT"]),
    }


def _usage(rng):
    shares = [0.0, 0.25, 0.5, 0.75, NAN, None]
    return [
        {"season": season, "team": team}
        | {
            f"{kind}_usage": rng.choice(shares)
            for kind in ("total", "passing", "rushing")
        }
        for season in SEASONS
        for team in rng.sample(SCHOOLS, 9)
    ]


def _talent(rng):
    name_variants = [
        *SCHOOLS,
        "hub state ",
        "Hbu State",
        "Elan A&M",
        "U Tech",
        "Nowhere",
        "",
    ]
    rows = [
        {
            "year": season,
            "school": school,
            "talent": rng.choice([NAN, None, *range(500, 510)]),
        }
        for season in SEASONS[2:]
        for school in rng.sample(name_variants, 14)
    ]
    return _inject_duplicates(rng, rows)


def _make_pages(rng, games):
    cell_values = ["-.12", "85%", "1,234", ".4*", "n/a", "", "35-10", "1e3", "7."]
    aliases = {HUB: "HUB", "Louisiana Monroe": "ULM", "Minor": "Minr"}
    pages = [{"page_id": 0, "season": 2014, "kind": "gr", "html": None}]
    for season in (2008, 2020, 2022):
        sections = {}
        for row in (row for row in games if row["season"] == season):
            label = {14: "C", 12: "11", 1: "0"}.get(row["week"], row["week"])
            week = "P" if row["season_type"] == "postseason" else label
            opponent = aliases.get(row["away_team"], row["away_team"])
            cells = [
                week,
                opponent,
                rng.choice("WWLLT"),
                "7-0",
                *rng.choices(cell_values, k=17),
            ]
            rows = sections.setdefault(
                aliases.get(row["home_team"], row["home_team"]), []
            )
            rows += [cells[: rng.choice([2, 3, 8, 21, 21, 21])]] * rng.choice([1, 1, 2])
        for kind in ("gr", "gs", "other"):
            pages.append(make_page(len(pages), sections, kind, season))
    return pages


def _make_history(rng, games):
    rows = [
        {
            "game_id": row["game_id"],
            "season": row["season"],
            "team": row[f"{side}_team"],
            "final_score": f"{row['home_points']}-{row['away_points']}",
            "offense_rating": rng.choice([NAN, -1.0, 0.5, 2.0]),
            "edition": "final",
        }
        for row in games[40:]
        for side in ("home", "away")
        if row["season"] != 2008
    ]
    return _inject_duplicates(rng, [_inject_nulls(rng, row, (), 0.05) for row in rows])
