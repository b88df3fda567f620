-- Covers pages whose rows can all be written out.
WITH counted AS (
    SELECT page_id, season, kind, count(row_idx) AS n_rows,
           count(*) FILTER (len(cells) >= 3 AND CASE kind
               WHEN 'gr' THEN contains(cells[2], 'Game Rating')
               WHEN 'gs' THEN cells[3] NOT IN ('R', 'L', 'W') END) AS n_sections
    FROM rating_pages LEFT JOIN $extract_html_table USING (page_id)
    GROUP BY ALL
), game_rows AS (
    SELECT page_id, count(row_idx) AS n_game_rows, count(*) FILTER (len(cells) < 21) AS n_short_rows
    FROM rating_pages LEFT JOIN $page_sections USING (page_id)
    GROUP BY ALL
)
SELECT *, 0::BIGINT AS n_oversized_rows, NULL::INT AS first_oversized_row,
       CASE WHEN n_rows = 0 THEN 'no table' WHEN n_game_rows = 0 THEN 'no games'
            WHEN n_short_rows > 0 THEN 'short rows' ELSE 'ok' END AS status
FROM counted JOIN game_rows USING (page_id)
