WITH placed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, played_at) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM (SELECT DISTINCT * FROM plays)
    WHERE kickoff_play <> 1 AND rush + pass = 1 AND offense_play IS NOT NULL AND played_at IS NOT NULL
)
SELECT game_id, offense_play AS offense, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
       count(*) AS n_plays, coalesce(sum(yards_gained), 0)::BIGINT AS yards,
       coalesce(sum(if(isnan(epa), NULL, epa)), 0) AS epa_tot
FROM placed
GROUP BY ALL
