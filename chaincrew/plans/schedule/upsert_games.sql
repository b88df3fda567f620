WITH latest AS (
    SELECT * EXCLUDE (revision_id, fetched_at), revision_id
    FROM game_revisions
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, revision_id DESC) = 1
), same AS (SELECT * EXCLUDE (revision_id) FROM latest INTERSECT SELECT * FROM games)
SELECT *, CASE WHEN game_id NOT IN (SELECT game_id FROM games) THEN 'inserted'
               WHEN game_id IN (SELECT game_id FROM same) THEN 'unchanged' ELSE 'updated' END AS action
FROM latest
UNION ALL
SELECT *, NULL, 'unchanged' FROM games WHERE game_id NOT IN (SELECT game_id FROM latest)
