WITH sides AS (
    SELECT season, home_score + away_score AS points, over_under,
           unnest([home_team, away_team]) AS team,
           unnest([1, -1]) * (home_score + spread - away_score) AS cover
    FROM $game_info
    WHERE spread IS NOT NULL AND result IS NOT NULL AND home_team <> away_team
)
SELECT season, team, count(*) FILTER (cover > 0) AS covers, count(*) FILTER (cover < 0) AS fails,
       count(*) FILTER (cover = 0) AS pushes, covers / nullif(covers + fails, 0) AS cover_rate,
       avg(cover) AS mean_cover_margin, count(*) FILTER (points > over_under) AS overs,
       count(*) FILTER (points < over_under) AS unders
FROM sides
GROUP BY season, team
