SELECT least(7, greatest(-7, home_rest - away_rest)) AS rest_gap, neutral_site, count(*) AS n_games,
       avg(result) AS mean_margin, avg((result > 0)::INT) AS home_win_rate,
       count(spread) AS n_priced, avg(result + spread) AS mean_cover_margin
FROM $game_info
WHERE result IS NOT NULL
GROUP BY ALL
