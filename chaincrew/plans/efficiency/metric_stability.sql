WITH rates AS (
    SELECT season, team, side, epapp, epapp_pass, epapp_rush, explosiveness, sr, sr_rush, sr_pass,
           n_rush / (n_rush + n_pass) AS rush_rate, havoc, td_rate, to_rate, first_down_rate, ypp,
           available_yard_perc, penalty_rate, garbage_rate
    FROM $season_efficiency
    WHERE team IS NOT NULL AND n >= 50
), listed AS (UNPIVOT rates ON COLUMNS(* EXCLUDE (season, team, side)) INTO NAME metric VALUE rate)
SELECT a.side, a.metric, count(*) AS n_pairs,
       if(min(a.rate) < max(a.rate) AND min(b.rate) < max(b.rate), corr(a.rate, b.rate), NULL) AS correlation,
       if(min(a.rate) < max(a.rate), regr_slope(b.rate, a.rate), NULL) AS slope
FROM listed AS a
JOIN listed AS b ON b.team = a.team AND b.side = a.side AND b.metric = a.metric AND b.season = a.season + 1
GROUP BY a.side, a.metric
