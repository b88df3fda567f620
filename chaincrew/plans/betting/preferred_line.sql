WITH typed AS (
    SELECT * REPLACE (
        if(regexp_full_match(spread, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *'), try_cast(spread AS DOUBLE), NULL) AS spread,
        if(regexp_full_match(over_under, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *'), try_cast(over_under AS DOUBLE), NULL)
            AS over_under
    )
    FROM betting_lines
), ranked AS (
    SELECT *, list_position(
        ['consensus', 'teamrankings', 'numberfire', 'Caesars', 'Caesars (Pennsylvania)',
         'William Hill (New Jersey)', 'SugarHouse', 'Bovada'], provider) AS place
    FROM typed
)
SELECT game_id, season, week, season_type, if(place > 0, provider, NULL) AS provider, spread,
       max(over_under) OVER (PARTITION BY game_id) AS over_under, formatted_spread, home_score, away_score
FROM ranked
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY place NULLS LAST, line_seq) = 1
