WITH mentions AS (
    SELECT 'games' AS feed, unnest([home_team, away_team]) AS raw_name FROM games
    UNION ALL SELECT 'plays', unnest([offense_play, defense_play]) FROM plays
    UNION ALL SELECT 'team_talent', school FROM team_talent
), resolved AS (
    SELECT feed, raw_name, count(*) AS n_mentions,
           CASE coalesce(a.canonical, raw_name)
               WHEN 'UL Monroe' THEN 'Louisiana Monroe' WHEN 'UTSA' THEN 'UT San Antonio'
               ELSE coalesce(a.canonical, raw_name) END AS canonical
    FROM mentions LEFT JOIN team_aliases AS a ON a.alias = raw_name
    WHERE raw_name IS NOT NULL
    GROUP BY ALL
)
SELECT resolved.*, team_id FROM resolved LEFT JOIN teams ON team = canonical
