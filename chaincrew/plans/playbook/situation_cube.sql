WITH calls AS (
    SELECT *, year AS season, offense_play AS offense,
           CASE WHEN distance > 7 THEN 'long' WHEN distance > 3 THEN 'medium'
                WHEN distance <= 3 THEN 'short' END AS band
    FROM plays
    WHERE kickoff_play <> 1 AND rush + pass = 1
)
SELECT grouping(season, offense, down, band)::INT AS rolled_up, season, offense, down, band,
       count(*) AS n_plays, avg((pass = 1)::INT) AS pass_rate, avg(yards_gained) AS ypp,
       avg(if(isnan(epa), NULL, epa)) AS epapp
FROM calls
GROUP BY CUBE (season, offense, down, band)
HAVING count(*) > 0
