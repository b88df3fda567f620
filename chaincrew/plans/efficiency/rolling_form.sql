WITH outings AS (
    SELECT game_id, offense_play AS offense, season, try_cast(start_date AS TIMESTAMP) AS kickoff,
           count(*) AS n, sum(epa) AS total
    FROM plays JOIN games USING (game_id)
    WHERE kickoff_play <> 1 AND rush + pass = 1 AND isfinite(epa) AND offense_play IS NOT NULL
    GROUP BY ALL
)
SELECT game_id, offense, season, (row_number() OVER w)::INT AS game_no, n AS n_plays, total / n AS epapp,
       sum(total) OVER recent / sum(n) OVER recent AS last3_epapp,
       sum(total) OVER earlier / sum(n) OVER earlier AS prior_epapp
FROM outings
WHERE kickoff IS NOT NULL
WINDOW w AS (PARTITION BY season, offense ORDER BY kickoff, game_id),
       recent AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       earlier AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
