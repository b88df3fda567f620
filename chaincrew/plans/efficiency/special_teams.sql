SELECT game_id, offense_play AS offense, defense_play AS defense, count(*) FILTER (punt = 1) AS n_punts,
       coalesce(sum(if(isnan(sharp_rerun), NULL, sharp_rerun)) FILTER (punt = 1), 0) AS sharp_rerun_tot,
       coalesce(sum(if(isnan(epa), NULL, epa)) FILTER (punt = 1), 0) AS epa_punts,
       count(*) FILTER (attempt) AS n_fg_att,
       count(*) FILTER (attempt AND play_type LIKE '%Good%') AS n_fg_make,
       if(n_fg_att > 0 AND count(if(isnan(fg_make_prob), NULL, fg_make_prob)) FILTER (attempt) = n_fg_att,
          sum(fg_make_prob) FILTER (attempt), 0) AS exp_fg_make
FROM (SELECT *, play_type LIKE '%Field Goal%' AS attempt FROM plays)
WHERE punt = 1 OR attempt
GROUP BY game_id, offense_play, defense_play
