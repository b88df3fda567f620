WITH observations AS (
    SELECT season, game_id, unnest(['home', 'away']) AS location,
           if(season_type = 'regular', week, max(week) OVER () + 1) AS true_week,
           unnest([home_team, away_team]) AS offense, unnest([away_team, home_team]) AS defense,
           unnest([home_points, away_points]) AS value
    FROM games
    WHERE home_points IS NOT NULL AND away_points IS NOT NULL
)
SELECT season, unnest(generate_series(true_week, max(true_week) OVER (PARTITION BY season)))::INT AS as_of_week,
       * EXCLUDE (season)
FROM observations
