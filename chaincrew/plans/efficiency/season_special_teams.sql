WITH kicks AS (
    SELECT *, play_type LIKE '%Field Goal%' AS attempt, (play_type LIKE '%Good%')::INT AS made,
           unnest([offense_play, defense_play]) AS team, unnest(['own', 'against']) AS side
    FROM plays
)
SELECT year AS season, team, side, count(*) FILTER (punt = 1) AS n_punts,
       avg(if(isnan(sharp_rerun), NULL, sharp_rerun)) FILTER (punt = 1) AS mean_punt_score,
       avg(if(isnan(epa), NULL, epa)) FILTER (punt = 1) AS mean_punt_epa,
       count(*) FILTER (attempt) AS n_fg_att, count(*) FILTER (attempt AND made = 1) AS n_fg_make,
       coalesce(sum(made - if(isnan(fg_make_prob), NULL, fg_make_prob)) FILTER (attempt), 0) AS makes_over_expected
FROM kicks
WHERE (punt = 1 OR attempt) AND team IS NOT NULL
GROUP BY year, team, side
