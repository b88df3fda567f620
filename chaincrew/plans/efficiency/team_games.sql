WITH efficiency AS (SELECT * FROM $game_efficiency), sides AS (
    SELECT p.season, p.week, season_type, game_id, side AS location, team, opp AS opponent
    FROM $team_perspectives AS p JOIN games USING (game_id) JOIN $classify_games USING (game_id)
    WHERE team <> opp AND fcs_h + fcs_a < 2
), own AS (
    SELECT game_id, season, week, offense AS team, defense AS opponent,
           COLUMNS(* EXCLUDE (game_id, season, week, offense, defense))::DOUBLE AS "\0_off"
    FROM efficiency
), allowed AS (
    SELECT game_id, season, week, defense AS team, offense AS opponent,
           COLUMNS(* EXCLUDE (game_id, season, week, offense, defense))::DOUBLE AS "\0_def"
    FROM efficiency
), kicking AS (
    SELECT game_id, offense AS team, defense AS opponent,
           COLUMNS(* EXCLUDE (game_id, offense, defense))::DOUBLE AS "\0_off",
           COLUMNS(* EXCLUDE (game_id, offense, defense))::DOUBLE AS "\0_def"
    FROM $special_teams
)
SELECT * FROM sides
LEFT JOIN own USING (game_id, season, week, team, opponent)
LEFT JOIN allowed USING (game_id, season, week, team, opponent)
LEFT JOIN kicking USING (game_id, team, opponent)
