WITH sides AS (
    SELECT game_id, side, p.season, team,
           (try_cast(start_date AS TIMESTAMP) - INTERVAL 7 HOUR)::DATE AS game_date
    FROM $team_perspectives AS p JOIN games USING (game_id)
), dated AS (
    SELECT game_id, team, lag(game_id) OVER w AS previous_game_id, game_date - lag(game_date) OVER w AS gap
    FROM (SELECT DISTINCT game_id, season, team, game_date FROM sides WHERE game_date IS NOT NULL)
    WINDOW w AS (PARTITION BY season, team ORDER BY game_date, game_id)
)
SELECT sides.*, previous_game_id, coalesce(gap, 7)::INT AS rest
FROM sides LEFT JOIN dated USING (game_id, team)
