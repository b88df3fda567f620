WITH aliased AS (
    SELECT season, cells, list_transform(
        [coalesce(t.canonical, team), coalesce(o.canonical, cells[2])],
        lambda school: CASE school WHEN 'UL Monroe' THEN 'Louisiana Monroe'
                                   WHEN 'UTSA' THEN 'UT San Antonio' ELSE school END) AS schools
    FROM $page_sections
    LEFT JOIN team_aliases AS t ON t.alias = team
    LEFT JOIN team_aliases AS o ON o.alias = cells[2]
    WHERE kind = 'gr'
), labeled AS (
    SELECT *, schools[1] AS team, schools[2] AS opp,
           CASE WHEN cells[1] = 'C' AND season >= 2009 THEN '14'
                WHEN cells[1] = 'C' THEN (SELECT max(week) FROM games WHERE games.season = aliased.season)::TEXT
                WHEN cells[1] = 'P' THEN 'B'
                WHEN cells[1] = '11' AND season = 2020 AND schools[1] IN ('California', 'UCLA') THEN '12'
                WHEN cells[1] = '0' THEN '1' ELSE cells[1] END AS week
    FROM aliased
)
SELECT game_id, r.week, team, opp, r.season, cells[3] AS result, cells[4] AS final_score,
       cells[5] AS non_garbage_score,
       cells[7] AS game_rating,
       cells[8] AS game_rating_percentile,
       cells[9] AS game_rating_rank,
       cells[11] AS offense_rating,
       cells[12] AS offense_rating_percentile,
       cells[13] AS offense_rating_rank,
       cells[15] AS defense_rating,
       cells[16] AS defense_rating_percentile,
       cells[17] AS defense_rating_rank,
       cells[19] AS special_teams_rating,
       cells[20] AS special_teams_rating_percentile,
       cells[21] AS special_teams_rating_rank
FROM labeled AS r
LEFT JOIN games AS g
  ON g.season = r.season AND r.week = if(season_type = 'postseason', 'B', g.week::TEXT)
 AND list_sort(schools) IS NOT DISTINCT FROM list_sort([home_team, away_team])
