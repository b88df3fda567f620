SELECT game_id, offense_play AS offense, count(*) AS n, count(DISTINCT [drive_id]) AS n_drive,
       coalesce(sum(td_play), 0)::BIGINT AS tds, coalesce(sum(if(isnan(epa), NULL, epa)), 0) AS epa_tot,
       epa_tot / n AS epapp, tds / n_drive AS td_rate, max(play_seq) AS last_play_seq
FROM plays
WHERE kickoff_play <> 1 AND rush + pass = 1
  AND (period BETWEEN 1 AND 4 AND abs(score_diff) > [43, 37, 27, 22][period]) IS NOT TRUE
GROUP BY game_id, offense_play
