WITH fetches AS (
    SELECT *, {'a': start_date, 'b': venue, 'c': home_points, 'd': away_points} AS state
    FROM (SELECT * FROM games UNION BY NAME SELECT * FROM game_revisions)
), starts AS (
    SELECT * FROM fetches
    WINDOW w AS (PARTITION BY game_id ORDER BY fetched_at NULLS FIRST, revision_id)
    QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT game_id, (row_number() OVER v)::INT AS version, start_date, venue, home_points, away_points,
       fetched_at AS valid_from, lead(fetched_at) OVER v AS valid_to,
       lead(game_id) OVER v IS NULL AS is_current
FROM starts
WINDOW v AS (PARTITION BY game_id ORDER BY fetched_at NULLS FIRST, revision_id)
