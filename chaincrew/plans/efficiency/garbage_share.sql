SELECT game_id, offense_play AS offense, count(*) AS n_plays, count(*) FILTER (garbage) AS n_garbage,
       n_garbage / n_plays AS garbage_rate, min(play_seq) FILTER (garbage) AS first_garbage_seq,
       avg(if(isnan(epa), NULL, epa)) FILTER (garbage) AS epapp_garbage,
       avg(if(isnan(epa), NULL, epa)) FILTER (garbage IS NOT TRUE) AS epapp_competitive
FROM (SELECT *, period BETWEEN 1 AND 4 AND abs(score_diff) > [43, 37, 27, 22][period] AS garbage FROM plays)
WHERE kickoff_play <> 1 AND rush + pass = 1
GROUP BY game_id, offense_play
