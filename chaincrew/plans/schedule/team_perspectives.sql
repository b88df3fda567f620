SELECT *, (CASE WHEN result > 0 THEN 1 WHEN result < 0 THEN 0 WHEN result = 0 THEN 0.5 END)::DOUBLE AS outcome
FROM (
    SELECT game_id, 'home' AS side, season, week, home_team AS team, away_team AS opp,
           home_points - away_points AS result
    FROM games
    UNION ALL
    SELECT game_id, 'away', season, week, away_team, home_team, away_points - home_points FROM games
)
