WITH openers AS (
    SELECT *, count(*) OVER w AS n_plays,
           count(*) FILTER (kickoff_play <> 1 AND rush + pass = 1) OVER w AS n_scrimmage,
           coalesce(sum(if(isnan(epa), NULL, epa)) OVER w, 0) AS epa_tot
    FROM (SELECT DISTINCT * FROM plays WHERE drive_id IS NOT NULL)
    WINDOW w AS (PARTITION BY game_id, drive_id)
    QUALIFY play_seq = min(play_seq) OVER w
)
SELECT game_id, drive_id, year AS season,
       (row_number() OVER (PARTITION BY game_id ORDER BY play_seq))::INT AS drive_no,
       offense_play AS offense, drive_result, drive_start_yards_to_goal AS available_yards,
       drive_end_yards_to_goal AS final_yards, available_yards - final_yards AS drive_yards,
       (drive_result = 'TD')::INT AS drive_td, n_plays, n_scrimmage, epa_tot
FROM openers
