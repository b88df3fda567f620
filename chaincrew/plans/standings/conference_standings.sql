WITH results AS (
    SELECT p.*, home_conference AS conference
    FROM $team_perspectives AS p JOIN games USING (game_id)
    WHERE result IS NOT NULL AND team <> opp AND season_type = 'regular' AND conference_game
      AND home_conference = away_conference
), records AS (
    SELECT season, conference, team, count(*) FILTER (result > 0) AS wins,
           count(*) FILTER (result < 0) AS losses, count(*) FILTER (result = 0) AS "ties",
           sum(result)::BIGINT AS point_diff, (wins + "ties" / 2) / count(*) AS win_pct
    FROM results
    GROUP BY season, conference, team
), tiebreaks AS (
    SELECT *, (
        SELECT coalesce(sum(sign(r.result)), 0)::BIGINT
        FROM results AS r
        JOIN records AS o ON o.season = r.season AND o.conference = r.conference AND o.team = r.opp
        WHERE r.season = t.season AND r.conference = t.conference AND r.team = t.team AND o.win_pct = t.win_pct
    ) AS head_to_head
    FROM records AS t
)
SELECT *, (rank() OVER (
    PARTITION BY season, conference ORDER BY win_pct DESC, head_to_head DESC, point_diff DESC))::INT AS place
FROM tiebreaks
