-- Which rows the opponent adjustment has follows from its observations, without fitting anything.
WITH observations AS (SELECT * FROM $rating_observations), rated AS (
    SELECT season, team, min(week) AS first_week, max(max(week)) OVER (PARTITION BY season) AS last_week
    FROM (SELECT season, week, unnest([offense, defense]) AS team FROM observations)
    GROUP BY season, team
), mentions AS (
    SELECT 'game_info' AS product, season, game_id, unnest([home_team, away_team]) AS team, unnest([1, 0]) AS n
    FROM $game_info
    UNION ALL SELECT 'game_stats', season, game_id, team, 1 FROM $game_stats
    UNION ALL SELECT 'preseason_stats', season, NULL, team, 1 FROM $preseason_stats
    UNION ALL SELECT 'opp_adj', season, NULL, team, last_week - first_week + 1 FROM rated
    UNION ALL SELECT 'opp_adj', season + 1, NULL, team, 1 FROM rated
    UNION ALL SELECT 'rating_history_refresh', season, game_id, team, 1 FROM $rating_history_refresh
)
SELECT product, season, sum(n)::BIGINT AS n_rows, count(DISTINCT game_id) AS n_games,
       count(DISTINCT team) AS n_teams
FROM mentions
GROUP BY product, season
