WITH marked AS (
    SELECT *,
           regexp_full_match(spread, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *') AS spread_ok,
           regexp_full_match(over_under, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *') AS total_ok,
           min(line_seq) OVER (
               PARTITION BY game_id, season, week, season_type, start_date, home_team, home_conference,
                            home_score, away_team, away_conference, away_score, provider, spread,
                            formatted_spread, over_under, quoted_at) AS first_seq
    FROM betting_lines
    WHERE season BETWEEN 2014 AND 2022
)
SELECT line_seq, game_id, season, week, provider, quoted_at,
       if(spread_ok, try_cast(spread AS DOUBLE), NULL) AS spread,
       if(total_ok, try_cast(over_under AS DOUBLE), NULL) AS over_under,
       CASE WHEN spread_ok THEN 'ok' WHEN NOT spread_ok THEN 'unreadable' ELSE 'missing' END AS spread_status,
       CASE WHEN total_ok THEN 'ok' WHEN NOT total_ok THEN 'unreadable' ELSE 'missing' END AS total_status,
       nullif(first_seq, line_seq) AS repeat_of
FROM marked
