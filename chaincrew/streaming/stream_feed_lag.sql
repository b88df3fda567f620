SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS n_rows, count(DISTINCT game_id) AS n_games,
       count(*) FILTER (played_at IS NULL) AS n_untimed,
       count(*) FILTER (loaded_at > played_at + INTERVAL 1 HOUR) AS n_late,
       floor(max(epoch_us(loaded_at) - epoch_us(played_at)) / 1e6)::BIGINT AS max_lag_seconds
FROM plays
GROUP BY ALL
