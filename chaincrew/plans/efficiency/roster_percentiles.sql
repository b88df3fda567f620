WITH listed AS (
    SELECT * FROM (
        SELECT season, team, feature, value
        FROM (UNPIVOT returning_usage ON COLUMNS('usage') INTO NAME feature VALUE value)
        UNION
        SELECT year, school, 'talent', talent FROM team_talent
    )
    WHERE NOT isnan(value)
)
SELECT a.*, (rank() OVER (PARTITION BY a.season, a.feature ORDER BY a.value DESC))::INT AS value_rank,
       cume_dist() OVER (PARTITION BY a.season, a.feature ORDER BY a.value) AS percentile,
       a.value - b.value AS change
FROM listed AS a
LEFT JOIN listed AS b ON b.team = a.team AND b.feature = a.feature AND b.season = a.season - 1
