WITH numbers AS (
    SELECT year, COLUMNS(* EXCLUDE (
        game_id, play_seq, drive_id, year, offense_play, defense_play, play_type, play_text,
        drive_result, played_at, loaded_at))::DOUBLE AS "\0"
    FROM plays
), listed AS (
    SELECT year, column_name, if(isnan(raw), NULL, raw) AS x
    FROM numbers UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (year))))
)
SELECT year, column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean_value, coalesce(sum(x), 0) AS lenient_sum,
       if(n_missing = 0, lenient_sum, NULL) AS strict_sum
FROM listed
GROUP BY year, column_name
