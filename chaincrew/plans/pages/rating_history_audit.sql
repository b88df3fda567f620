WITH sides AS (
    SELECT game_id, unnest([home_team, away_team]) AS team,
           unnest([home_points || '-' || away_points, away_points || '-' || home_points]) AS expected_score
    FROM games
    WHERE home_points + away_points IS NOT NULL AND home_team <> away_team
      AND season IN (SELECT season FROM rating_history)
), expected AS (
    SELECT * FROM sides WHERE team IN (SELECT team FROM teams WHERE division = 'FBS')
), found AS (
    SELECT game_id, team, count(*) AS n, min(final_score) AS score
    FROM rating_history
    WHERE game_id IS NOT NULL AND team IS NOT NULL
    GROUP BY ALL
)
SELECT game_id, team, coalesce(n, 0) AS n_rows, expected_score,
       CASE WHEN expected_score IS NULL THEN 'unexpected' WHEN n_rows = 0 THEN 'missing'
            WHEN n_rows > 1 THEN 'repeated' WHEN score IS DISTINCT FROM expected_score THEN 'score_differs'
            ELSE 'ok' END AS status
FROM expected FULL JOIN found USING (game_id, team)
