SELECT * FROM games WHERE season BETWEEN 2014 AND 2022 AND season_type IN ('regular', 'postseason')
