WITH revised AS (SELECT * EXCLUDE (revision_id, action) FROM $upsert_games)
SELECT * FROM (WITH games AS (SELECT * FROM revised) SELECT * FROM $game_info)
