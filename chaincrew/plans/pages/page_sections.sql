WITH titled AS (
    SELECT page_id, row_idx, season, kind, cells,
           if(kind = 'gr', contains(cells[2], 'Game Rating'), cells[3] NOT IN ('R', 'L', 'W')) AS title
    FROM $extract_html_table JOIN rating_pages USING (page_id)
    WHERE len(cells) >= 3 AND kind IN ('gr', 'gs')
), numbered AS (
    SELECT *, (sum(title::INT) OVER (PARTITION BY page_id ORDER BY row_idx))::INT AS section FROM titled
), headed AS (
    SELECT *, first(cells[1]) OVER (PARTITION BY page_id, section ORDER BY row_idx) AS heading FROM numbered
)
SELECT page_id, row_idx, season, kind, section,
       nullif(regexp_extract(heading, '^([^\r\n]*) 2', 1), '') AS team, cells
FROM headed
WHERE NOT title AND cells[2] <> 'Opponent'
