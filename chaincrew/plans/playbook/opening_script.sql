WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY game_id, offense_play ORDER BY play_seq) AS place
    FROM (SELECT DISTINCT * FROM plays)
    WHERE kickoff_play <> 1 AND rush + pass = 1 AND offense_play IS NOT NULL
)
SELECT year AS season, offense_play AS offense, if(place <= 15, 'opening', 'rest') AS phase,
       count(DISTINCT game_id) AS n_games, count(*) AS n_plays, avg((pass = 1)::INT) AS pass_rate,
       avg(if(isnan(epa), NULL, epa)) AS epapp
FROM calls
GROUP BY ALL
