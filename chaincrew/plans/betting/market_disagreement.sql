WITH timed AS (
    SELECT line_seq, game_id, provider, quoted_at, try_cast(betting_lines.spread AS DOUBLE) AS spread
    FROM betting_lines
    WHERE provider IS NOT NULL AND quoted_at IS NOT NULL
      AND regexp_full_match(betting_lines.spread, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
), boards AS (
    SELECT q.*, b.provider AS holder, b.spread AS standing
    FROM timed AS q
    JOIN timed AS b ON b.game_id = q.game_id AND (b.quoted_at, b.line_seq) <= (q.quoted_at, q.line_seq)
    QUALIFY row_number() OVER (
        PARTITION BY q.line_seq, b.provider ORDER BY b.quoted_at DESC, b.line_seq DESC) = 1
)
SELECT line_seq, game_id, provider, spread, count(*)::INT AS n_providers,
       min(standing) AS low_spread, max(standing) AS high_spread,
       first(holder ORDER BY standing DESC, holder) AS best_home_provider
FROM boards
GROUP BY line_seq, game_id, provider, spread
