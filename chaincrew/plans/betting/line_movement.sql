WITH timed AS (
    SELECT line_seq, game_id, provider, quoted_at, try_cast(betting_lines.spread AS DOUBLE) AS spread
    FROM betting_lines
    WHERE provider IS NOT NULL AND quoted_at IS NOT NULL
      AND regexp_full_match(betting_lines.spread, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
), steps AS (
    SELECT *, row_number() OVER w AS place, abs(spread - lag(spread) OVER w) AS step,
           epoch_us(lead(quoted_at) OVER w) - epoch_us(quoted_at) AS held
    FROM timed
    WINDOW w AS (PARTITION BY game_id, provider ORDER BY quoted_at, line_seq)
)
SELECT game_id, provider, count(*) AS n_quotes, count(*) FILTER (step > 0) AS n_moves,
       arg_min(spread, place) AS open_spread, arg_max(spread, place) AS last_spread,
       min(spread) AS low_spread, max(spread) AS high_spread, coalesce(max(step), 0) AS largest_move,
       if(sum(held) > 0, sum(spread * held) / sum(held), arg_max(spread, place)) AS time_weighted_spread
FROM steps
GROUP BY game_id, provider
