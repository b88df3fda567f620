"""Brute-force reference implementations of the jobs that cannot be expressed in SQL."""

from collections import Counter, defaultdict

import numpy as np


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def ridge(rows, factors, penalty=0.153):
    """Fit a dense ridge regression and return the intercept and {(factor, level): effect}."""
    levels = sorted({(factor, row[factor]) for row in rows for factor in factors})
    design = np.array(
        [[row[factor] == level for factor, level in levels] for row in rows], float
    )
    values = np.array([row["value"] for row in rows], float)
    effects = np.zeros(len(levels))
    has_variance = design.var(axis=0) > 0
    if np.ptp(values) > 0:
        centered = (design - design.mean(axis=0))[:, has_variance]
        gram = centered.T @ centered / len(rows)
        gram += np.diag(penalty / values.std() * centered.var(axis=0))
        effects[has_variance] = np.linalg.solve(gram, centered.T @ values / len(rows))
    intercept = float(values.mean() - design.mean(axis=0) @ effects)
    return intercept, dict(zip(levels, effects.tolist(), strict=True))


def compute_weekly_ratings(observations):
    """Return {(season, week, team): {"<side>_<metric>": rating}}, including week 0."""
    ratings = defaultdict(dict)
    groups = group_by(observations, lambda row: (row["season"], row["metric"]))
    for (season, metric), rows in groups.items():
        weeks = [row["week"] for row in rows]
        for week in range(min(weeks), max(weeks) + 1):
            rows_to_date = [row for row in rows if row["week"] <= week]
            intercept, effects = ridge(rows_to_date, ("offense", "defense", "location"))
            week_keys = [
                (season, week),
                *([(season + 1, 0)] if week == max(weeks) else []),
            ]
            for (side, team), effect in effects.items():
                for week_key in week_keys if side != "location" else []:
                    ratings[(*week_key, team)][f"{side}_{metric}"] = intercept + effect
    return ratings


def elo(results):
    """Yield a season's Elo updates from rows with ``slate``, ``team``, ``opp`` and ``outcome``."""
    ratings = defaultdict(lambda: 1500.0)
    for (post, week), slate_rows in sorted(
        group_by(results, lambda row: row["slate"]).items()
    ):
        after = {}
        for team, games in group_by(slate_rows, lambda row: row["team"]).items():
            residuals = [
                row["outcome"]
                - 1 / (1 + 10 ** ((ratings[row["opp"]] - ratings[team]) / 400))
                for row in games
            ]
            after[team] = ratings[team] + 32 * sum(residuals) / len(games)
            yield "post" if post else "regular", week, team, len(games), ratings[
                team
            ], after[team]
        ratings.update(after)


def margin_ratings(results):
    teams = sorted({row["team"] for row in results})
    matchups = np.zeros((len(teams), len(teams)))
    margins = np.zeros(len(teams))
    for row in results:
        matchups[teams.index(row["team"]), teams.index(row["opp"])] += 1
        margins[teams.index(row["team"])] += row["result"]
    games = matchups.sum(axis=1)
    ratings = np.linalg.solve(np.diag(games + 2) - matchups, margins)
    columns = (games.astype(int), margins / games, ratings, matchups @ ratings / games)
    return zip(teams, *[column.tolist() for column in columns], strict=True)


def page_rank(results):
    teams = sorted({row["team"] for row in results})
    defeats = [(row["team"], row["opp"]) for row in results if row["result"] < 0]
    losses = Counter(loser for loser, _ in defeats)
    wins = Counter(winner for _, winner in defeats)
    scores = dict.fromkeys(teams, 1 / len(teams))
    for _ in range(300):
        dangling_mass = sum(score for team, score in scores.items() if not losses[team])
        contributions = dict.fromkeys(teams, dangling_mass / len(teams))
        for loser, winner in defeats:
            contributions[winner] += scores[loser] / losses[loser]
        scores = {
            team: 0.15 / len(teams) + 0.85 * contributions[team] for team in teams
        }
    return [(team, wins[team], losses[team], scores[team]) for team in teams]


def components(edges):
    """Return (node, minimum node in its connected component, component size) for every node."""
    members = {}
    for a, b in edges:
        merged = members.get(a, {a}) | members.get(b, {b})
        members.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in members.items()
    ]


def win_chains(results):
    teams = {row["team"] for row in results}
    victories = sorted(
        (row["team"], row["opp"]) for row in results if row["result"] > 0
    )
    wins = Counter(winner for winner, _ in victories)
    leader = min(teams, key=lambda team: (-wins[team], team))
    visited = {leader: (0, None)}
    for hops in range(len(teams)):
        for winner, loser in victories:
            if winner in visited and visited[winner][0] == hops:
                visited.setdefault(loser, (hops + 1, winner))
    return [(team, leader, *visited.get(team, (None, None))) for team in teams]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def bootstrap_means(drives):
    """Return EPA per play for bootstrap resamples of drives with ``n`` plays and total ``epa``."""
    plays, epa = (np.array([row[name] for row in drives]) for name in ("n", "epa"))
    indices = np.random.default_rng(0).integers(len(drives), size=(4000, len(drives)))
    return epa[indices].sum(axis=1) / plays[indices].sum(axis=1)
