SELECT year AS season, least(floor(10 * fg_make_prob), 9)::INT AS band, count(*) AS n_attempts,
       sum(made)::BIGINT AS n_made, avg(fg_make_prob) AS mean_prob, avg(made) AS make_rate,
       avg(pow(fg_make_prob - made, 2)) AS brier
FROM (SELECT *, (play_type LIKE '%Good%')::INT AS made FROM plays)
WHERE play_type LIKE '%Field Goal%' AND fg_make_prob BETWEEN 0 AND 1 AND isfinite(fg_make_prob)
GROUP BY ALL
