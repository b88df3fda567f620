-- Covers the site's own markup: three entities, and row spans on a row's first cell only.
WITH tables AS (
    SELECT page_id, regexp_extract(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                                   '(?is)<table[^>]*>(.*?)(</table|\z)', 1) AS markup
    FROM rating_pages
), written AS (
    SELECT page_id, generate_subscripts(parts, 1)::INT AS row_idx,
           regexp_split_to_array(unnest(parts), '(?i)<t[dh]\b')[2:] AS tags
    FROM (SELECT page_id, regexp_split_to_array(markup, '(?i)<tr\b')[2:] AS parts FROM tables)
), widened AS (
    SELECT page_id, row_idx,
           try_cast(regexp_extract(tags[1], '(?i)^[^>]*rowspan=\D?(\d+)', 1) AS INT) AS height,
           flatten(list_transform(tags, lambda tag: repeat(
               [trim(replace(replace(replace(regexp_replace('<' || tag, '<[^>]*>', '', 'g'),
                   '&nbsp;', chr(160)), '&#x27;', ''''), '&amp;', '&'),
                   ' ' || chr(9) || chr(10) || chr(13) || chr(160))],
               coalesce(try_cast(regexp_extract(tag, '(?i)^[^>]*colspan=\D?(\d+)', 1) AS INT), 1)
           ))) AS cells
    FROM written
)
SELECT r.page_id, r.row_idx, if(above.height IS NULL, r.cells, above.cells[:1] || r.cells) AS cells
FROM widened AS r
LEFT JOIN (SELECT * FROM widened WHERE height > 1) AS above
  ON above.page_id = r.page_id AND r.row_idx - above.row_idx BETWEEN 1 AND above.height - 1
