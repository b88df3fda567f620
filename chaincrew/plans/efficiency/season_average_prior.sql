SELECT season + 1 AS season, 0 AS week, team, avg(coalesce(COLUMNS('^.*_(off|def)$$'), 0)) AS "\0"
FROM $team_games AS played
GROUP BY played.season, team
