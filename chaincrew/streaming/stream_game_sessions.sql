WITH gaps AS (
    SELECT *, played_at > lag(played_at) OVER (PARTITION BY game_id ORDER BY played_at) + INTERVAL 15 MINUTE
              AS after_break
    FROM (SELECT DISTINCT * FROM plays WHERE played_at IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY game_id ORDER BY played_at) AS stretch FROM gaps
)
SELECT game_id, min(played_at) AS first_play_at, max(played_at) AS last_play_at, count(*) AS n_plays,
       count(*) FILTER (td_play = 1) AS n_touchdowns
FROM numbered
GROUP BY game_id, stretch
