WITH rates AS (
    SELECT season + 1 AS season, team, side, epapp, epapp_pass, epapp_rush, explosiveness, sr, sr_rush,
           sr_pass, n_rush / (n_rush + n_pass) AS rush_rate, havoc, td_rate, to_rate, first_down_rate,
           ypp, available_yard_perc, penalty_rate, garbage_rate
    FROM $season_efficiency
    WHERE team IS NOT NULL
), with_ball AS (
    SELECT season, team, COLUMNS(* EXCLUDE (season, team, side)) AS "last_season_\0_offense"
    FROM rates WHERE side = 'offense'
), without_ball AS (
    SELECT season, team, COLUMNS(* EXCLUDE (season, team, side)) AS "last_season_\0_defense"
    FROM rates WHERE side = 'defense'
)
SELECT * FROM with_ball FULL JOIN without_ball USING (season, team)
