WITH sides AS (
    SELECT year AS season, unnest(['offense', 'defense']) AS side,
           unnest([offense_play, defense_play]) AS team, epa
    FROM plays
    WHERE kickoff_play <> 1 AND rush + pass = 1 AND isfinite(epa)
), units AS (
    SELECT season, side, team, count(*) AS n_plays, avg(epa) AS epapp
    FROM sides
    WHERE team IN (SELECT team FROM teams WHERE division = 'FBS')
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY season, side ORDER BY if(side = 'offense', -epapp, epapp)))::INT AS place
FROM units
WHERE n_plays >= 50
QUALIFY place <= 25
