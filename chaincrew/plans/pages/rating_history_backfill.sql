WITH refreshed AS (SELECT DISTINCT season FROM rating_pages), merged AS (
    SELECT r.*, s.* EXCLUDE (week, team, opp, season, result, final_score)
    FROM $game_ratings AS r
    LEFT JOIN $game_splits AS s
      ON (s.season, s.team, s.week, s.opp, s.result, s.final_score)
         IS NOT DISTINCT FROM (r.season, r.team, r.week, r.opp, r.result, r.final_score)
    WHERE r.season IN (SELECT season FROM refreshed)
)
SELECT * FROM rating_history WHERE season IS NOT NULL AND season NOT IN (SELECT season FROM refreshed)
UNION ALL BY NAME
SELECT game_id, team, opp, season, result, final_score, non_garbage_score,
       try_cast(replace(regexp_extract(
           COLUMNS(* EXCLUDE (game_id, team, opp, season, result, final_score, non_garbage_score)),
           '-?((\d,?)*\d)?[.]\d(,?\d)*|-?\d(,?\d)*'), ',', '') AS DOUBLE) AS "\0"
FROM merged
