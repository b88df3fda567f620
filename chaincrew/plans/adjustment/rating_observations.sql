WITH rates AS (
    SELECT season, if(season_type = 'regular', week, max(week) OVER () + 1) AS week, game_id,
           team AS offense, opponent AS defense, location,
           tds_off / n_drive_off AS tds, first_downs_off / n_drive_off AS first_downs,
           epa_tot_off / n_off AS epa, yards_off / n_off AS yards,
           exp_epa_tot_off / nullif(success_off / n_off, 0) AS exp_epa,
           epa_rush_tot_off / nullif(n_rush_off, 0) AS epa_rush,
           success_rush_off / nullif(n_rush_off, 0) AS success_rush,
           epa_pass_tot_off / nullif(n_pass_off, 0) AS epa_pass,
           success_pass_off / nullif(n_pass_off, 0) AS success_pass,
           epa_punts_off / nullif(n_punts_off, 0) AS epa_punts
    FROM $game_stats AS s
    WHERE s.week > 0 AND tds_off IS NOT NULL
      AND team IN (SELECT team FROM teams WHERE division = 'FBS')
      AND opponent IN (SELECT team FROM teams WHERE division = 'FBS')
)
SELECT * EXCLUDE (rate), coalesce(rate, 0) AS value
FROM rates UNPIVOT INCLUDE NULLS (
    rate FOR metric IN (COLUMNS(* EXCLUDE (season, week, game_id, offense, defense, location))))
