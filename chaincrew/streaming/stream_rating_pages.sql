SELECT season, coalesce(canonical, s.team) AS team, count(*) AS n_games,
       count(*) FILTER (cells[3] = 'W') AS wins, count(value) AS n_rated,
       avg(value) AS mean_rating, max(value) AS best_rating
FROM $page_sections AS s
LEFT JOIN (SELECT * FROM $parse_numbers WHERE cell_idx = 7) USING (page_id, row_idx)
LEFT JOIN team_aliases ON alias = s.team
WHERE kind = 'gr' AND s.team IS NOT NULL AND cells[3] IN ('W', 'L', 'T')
GROUP BY ALL
