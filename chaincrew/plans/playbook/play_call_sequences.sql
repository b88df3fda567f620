WITH calls AS (
    SELECT DISTINCT *, if(pass = 1, 'P', 'R') AS next_call
    FROM plays
    WHERE kickoff_play <> 1 AND rush + pass = 1 AND drive_id IS NOT NULL AND offense_play IS NOT NULL
), preceded AS (
    SELECT *, lag(next_call, 2) OVER w || lag(next_call) OVER w AS previous_calls
    FROM calls
    WINDOW w AS (PARTITION BY game_id, drive_id, offense_play ORDER BY play_seq)
)
SELECT year AS season, offense_play AS offense, previous_calls, next_call, count(*) AS n_plays,
       count(*) / sum(count(*)) OVER (PARTITION BY year, offense_play, previous_calls) AS share,
       avg(if(isnan(epa), NULL, epa)) AS epapp
FROM preceded
WHERE previous_calls IS NOT NULL
GROUP BY year, offense_play, previous_calls, next_call
