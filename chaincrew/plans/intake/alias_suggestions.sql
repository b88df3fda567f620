-- DuckDB measures edits in bytes, so the code points of each pair are first renamed to ASCII.
WITH strangers AS (
    SELECT school AS raw_name FROM team_talent UNION SELECT cells[2] FROM $page_sections
    EXCEPT (SELECT team FROM teams UNION SELECT alias FROM team_aliases)
), pairs AS (
    SELECT raw_name, team,
           translate(trim(raw_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS a,
           translate(trim(team, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b,
           regexp_replace(a || b, '[[:ascii:]]', '', 'g') AS wide
    FROM strangers JOIN teams ON abs(length(trim(raw_name, ' ')) - length(trim(team, ' '))) <= 2
), measured AS (
    SELECT raw_name, team, levenshtein(translate(a, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                                       translate(b, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS edit_distance
    FROM pairs
), best AS (
    SELECT *, (row_number() OVER (PARTITION BY raw_name ORDER BY edit_distance, team))::INT AS suggestion_rank
    FROM measured
    WHERE edit_distance <= 2
    QUALIFY suggestion_rank <= 3
)
SELECT * FROM strangers LEFT JOIN best USING (raw_name)
