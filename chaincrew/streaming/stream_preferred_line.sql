SELECT p.game_id, min(q.line_seq) FILTER (p.provider IS NULL OR q.provider = p.provider) AS line_seq,
       p.provider, p.spread, p.over_under, count(*) AS n_quotes
FROM $preferred_line AS p JOIN betting_lines AS q ON q.game_id = p.game_id
GROUP BY p.game_id, p.provider, p.spread, p.over_under
