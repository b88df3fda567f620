WITH results AS (
    SELECT p.*, (season_type <> 'regular', p.week) AS slate
    FROM $team_perspectives AS p JOIN games USING (game_id)
    WHERE team <> opp
), past AS (
    SELECT g.game_id, g.side, e.opp, avg(e.result) AS margin
    FROM results AS g JOIN results AS e ON e.season = g.season AND e.team = g.team AND e.slate < g.slate
    WHERE e.result IS NOT NULL
    GROUP BY ALL
), shared AS (
    SELECT game_id, h.margin - a.margin AS edge
    FROM past AS h JOIN past AS a USING (game_id, opp)
    WHERE h.side = 'home' AND a.side = 'away'
)
SELECT game_id, season, count(edge) AS n_common, avg(edge) AS home_edge
FROM games LEFT JOIN shared USING (game_id)
WHERE home_team <> away_team
GROUP BY game_id, season
