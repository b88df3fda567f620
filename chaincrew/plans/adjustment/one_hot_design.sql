-- Every team occurs on both sides, so there are as many offense columns as defense columns.
WITH observations AS (
    SELECT season, game_id, unnest(['home', 'away']) AS location,
           unnest([home_team, away_team]) AS offense, unnest([away_team, home_team]) AS defense,
           unnest([home_points, away_points]) AS value
    FROM games
    WHERE home_points IS NOT NULL AND away_points IS NOT NULL
), sized AS (SELECT *, count(DISTINCT offense) OVER (PARTITION BY season) AS n_teams FROM observations)
SELECT * EXCLUDE (n_teams),
       (dense_rank() OVER (PARTITION BY season ORDER BY offense) - 1)::INT AS offense_index,
       (dense_rank() OVER (PARTITION BY season ORDER BY defense) - 1 + n_teams)::INT AS defense_index,
       (2 * n_teams + if(location = 'home', 1, 0))::INT AS location_index,
       (2 * n_teams + 2)::INT AS n_columns
FROM sized
