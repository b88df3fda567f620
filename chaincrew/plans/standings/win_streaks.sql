WITH results AS (
    SELECT team, game_id, ['L', 'T', 'W'][sign(result) + 2] AS letter,
           row_number() OVER (PARTITION BY team ORDER BY try_cast(start_date AS TIMESTAMP), game_id) AS place
    FROM $team_perspectives JOIN games USING (game_id)
    WHERE result IS NOT NULL AND team <> opp AND try_cast(start_date AS TIMESTAMP) IS NOT NULL
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY team, letter ORDER BY place) AS island FROM results
)
SELECT team, (row_number() OVER (PARTITION BY team ORDER BY min(place)))::INT AS streak_no, letter AS outcome,
       count(*) AS n_games, arg_min(game_id, place) AS first_game_id, arg_max(game_id, place) AS last_game_id,
       row_number() OVER (PARTITION BY team ORDER BY min(place) DESC) = 1 AS is_current
FROM islands
GROUP BY team, letter, island
