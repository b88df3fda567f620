SELECT page_id, row_idx, cell_idx, cells[cell_idx] AS cell_text,
       try_cast(replace(regexp_extract(cell_text, '-?((\d,?)*\d)?[.]\d(,?\d)*|-?\d(,?\d)*'), ',', '')
                AS DOUBLE) AS value
FROM (SELECT *, unnest([5, 7, 8, 9, 11, 12, 13, 15, 16, 17, 19, 20, 21]) AS cell_idx FROM $page_sections)
WHERE cell_idx <= len(cells)
