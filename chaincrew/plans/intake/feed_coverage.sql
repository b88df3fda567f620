WITH ids AS (
    SELECT game_id FROM games UNION SELECT game_id FROM plays UNION SELECT game_id FROM betting_lines
), played AS (
    SELECT game_id, count(*) AS n_rows, count(DISTINCT play_seq) AS n_distinct,
           greatest(max(play_seq), 0) - count(DISTINCT play_seq) FILTER (play_seq > 0) AS n_missing,
           count(DISTINCT play_seq) FILTER (loaded_at > played_at + INTERVAL 1 HOUR) AS n_late
    FROM plays
    GROUP BY game_id
), quoted AS (
    SELECT game_id, count(*) AS n_lines,
           count(*) FILTER (home_score <> home_points OR away_score <> away_points) AS n_conflicts
    FROM betting_lines LEFT JOIN games USING (game_id)
    GROUP BY game_id
)
SELECT game_id, season IS NOT NULL AS in_schedule, season, coalesce(n_rows, 0) AS n_play_rows,
       coalesce(n_distinct, 0) AS n_plays, coalesce(n_missing, 0) AS n_missing_plays,
       coalesce(n_late, 0) AS n_late_plays, coalesce(n_lines, 0) AS n_quotes,
       coalesce(n_conflicts, 0) AS n_score_conflicts
FROM ids LEFT JOIN games USING (game_id) LEFT JOIN played USING (game_id) LEFT JOIN quoted USING (game_id)
