SELECT game_id, season,
       CASE WHEN season_type = 'regular' THEN 'REG' ELSE 'BOWL' END AS game_type,
       CASE WHEN neutral_site THEN 'Neutral' WHEN NOT neutral_site THEN 'Home' END AS location,
       home_points - away_points AS result,
       (home_team NOT IN (SELECT team FROM teams WHERE division = 'FBS'))::INT AS fcs_h,
       (away_team NOT IN (SELECT team FROM teams WHERE division = 'FBS'))::INT AS fcs_a
FROM games
