WITH once AS (SELECT *, count(*) AS copies FROM plays GROUP BY ALL), checked AS (
    SELECT p.game_id, play_seq, year, copies, [rush, pass, punt, kickoff_play] AS flags, [
        if(len(list_filter(flags, lambda f: f IN (0, 1))) < 4 OR list_sum(flags) > 1, 'bad_flags', NULL),
        if(abs(yards_gained) > 100, 'bad_gain', NULL),
        if((rush = 1 OR pass = 1) AND (coalesce(down, 0) NOT BETWEEN 1 AND 4
                                       OR coalesce(distance, 0) NOT BETWEEN 1 AND 99), 'bad_situation', NULL),
        if(drive_id IS NULL, 'no_drive', NULL),
        if(g.game_id IS NULL, 'unknown_game', NULL),
        if(g.game_id IS NOT NULL AND list_sort([offense_play, defense_play])
                                     IS DISTINCT FROM list_sort([home_team, away_team]), 'wrong_teams', NULL),
        if(year <> season OR p.week <> g.week, 'wrong_week', NULL)
    ] AS findings
    FROM once AS p LEFT JOIN games AS g ON g.game_id = p.game_id
)
SELECT game_id, play_seq, year, copies, list_filter(findings, lambda f: f IS NOT NULL) AS faults,
       len(faults) = 0 AS is_clean
FROM checked
