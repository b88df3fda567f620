WITH workloads AS (
    SELECT year, offense_play AS team, split_part(play_text, ' runs for ', 1) AS rusher, count(*) AS carries
    FROM (SELECT DISTINCT * FROM plays)
    WHERE rush = 1 AND offense_play IS NOT NULL AND contains(play_text, ' runs for ')
    GROUP BY ALL
)
SELECT a.year + 1 AS season, a.team, count(*) AS n_rushers, sum(a.carries)::BIGINT AS n_carries,
       count(b.rusher) AS n_returning, sum(if(b.rusher IS NULL, 0, a.carries)) / n_carries AS returning_share
FROM workloads AS a
LEFT JOIN workloads AS b ON b.year = a.year + 1 AND b.team = a.team AND b.rusher = a.rusher
WHERE EXISTS (SELECT 1 FROM workloads AS c WHERE c.year = a.year + 1 AND c.team = a.team)
GROUP BY a.year, a.team
