WITH results AS (
    SELECT * FROM $team_perspectives WHERE result IS NOT NULL AND team <> opp
), records AS (
    SELECT season, team, count(*) AS n_games, avg(outcome) AS win_pct, avg((
        SELECT avg(o.outcome) FROM results AS o WHERE o.season = r.season AND o.team = r.opp AND o.opp <> r.team
    )) AS opp_win_pct
    FROM results AS r
    GROUP BY season, team
)
SELECT t.*, avg(o.opp_win_pct) AS opp_opp_win_pct
FROM records AS t
JOIN results AS r ON r.season = t.season AND r.team = t.team
JOIN records AS o ON o.season = t.season AND o.team = r.opp
GROUP BY ALL
