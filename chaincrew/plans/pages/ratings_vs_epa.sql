WITH measured AS (
    SELECT game_id, offense_play AS team, year AS season, avg(if(isnan(epa), NULL, epa)) AS x
    FROM plays
    WHERE kickoff_play <> 1 AND rush + pass = 1
    GROUP BY ALL
), published AS (
    SELECT game_id, team, season, avg(if(isnan(offense_rating), NULL, offense_rating)) AS y FROM rating_history GROUP BY ALL
)
SELECT season, count(*) AS n_pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM measured JOIN published USING (game_id, team, season)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY season
