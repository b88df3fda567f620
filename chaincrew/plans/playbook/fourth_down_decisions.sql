WITH decisions AS (
    SELECT *, CASE WHEN punt = 1 THEN 'punt' WHEN play_type LIKE '%Field Goal%' THEN 'kick'
                   WHEN rush = 1 OR pass = 1 THEN 'go' END AS choice
    FROM plays
    WHERE down = 4 AND offense_play IS NOT NULL AND distance IS NOT NULL AND yards_to_goal IS NOT NULL
), compared AS (
    SELECT *, avg((choice = 'go')::INT) OVER (
        PARTITION BY year, least(distance, 10), floor(yards_to_goal / 10)) AS go_rate
    FROM decisions
    WHERE choice IS NOT NULL
)
SELECT year AS season, offense_play AS offense, count(*) FILTER (choice = 'punt') AS n_punt,
       count(*) FILTER (choice = 'kick') AS n_kick, count(*) FILTER (choice = 'go') AS n_go,
       count(*) FILTER (choice = 'go' AND yards_gained >= distance) AS n_converted,
       sum(go_rate) AS expected_go, n_go / nullif(expected_go, 0) AS aggression
FROM compared
GROUP BY year, offense_play
