SELECT t.game_id, play_seq, line_seq, played_at, provider, spread,
       (epoch_us(quoted_at) - epoch_us(played_at)) // 1000000 AS delay_seconds
FROM (SELECT DISTINCT game_id, play_seq, played_at FROM plays WHERE td_play = 1 AND played_at IS NOT NULL) AS t
LEFT JOIN betting_lines AS q
  ON q.game_id = t.game_id AND quoted_at > played_at AND quoted_at <= played_at + INTERVAL 10 MINUTE
