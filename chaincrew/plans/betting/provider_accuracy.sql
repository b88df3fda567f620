SELECT c.season, provider, count(*) AS n_games, avg(result + spread) AS bias,
       avg(abs(result + spread)) AS mae, sqrt(avg(pow(result + spread, 2))) AS rmse,
       median(abs(result + spread)) AS median_abs_error,
       avg(abs(over_under - home_points - away_points)) AS total_mae
FROM $closing_lines AS c JOIN games USING (game_id)
WHERE result IS NOT NULL
GROUP BY c.season, provider
