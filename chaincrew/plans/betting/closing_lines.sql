WITH typed AS (
    SELECT * REPLACE (
        if(regexp_full_match(spread, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *'), try_cast(spread AS DOUBLE), NULL) AS spread,
        if(regexp_full_match(over_under, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *'), try_cast(over_under AS DOUBLE), NULL)
            AS over_under
    )
    FROM betting_lines
)
SELECT game_id, provider, g.season, line_seq, quoted_at, spread, over_under,
       home_points - away_points AS result,
       CASE WHEN result + spread > 0 THEN 'Win' WHEN result + spread < 0 THEN 'Lose'
            WHEN result + spread = 0 THEN 'Push' END AS home_bet,
       CASE WHEN home_points + away_points > over_under THEN 'Over'
            WHEN home_points + away_points < over_under THEN 'Under'
            WHEN home_points + away_points = over_under THEN 'Push' END AS total_bet
FROM typed JOIN games AS g USING (game_id)
WHERE provider IS NOT NULL AND spread IS NOT NULL AND quoted_at <= try_cast(g.start_date AS TIMESTAMP)
QUALIFY row_number() OVER (PARTITION BY game_id, provider ORDER BY quoted_at DESC, line_seq DESC) = 1
