WITH possessions AS (
    SELECT game_id, drive_id, min(play_seq) AS first_seq,
           list(struct_pack(play_seq, offense_play, play_type, yards_gained) ORDER BY play_seq) AS calls
    FROM (SELECT DISTINCT * FROM plays)
    GROUP BY game_id, drive_id
)
SELECT game_id, count(*) AS n_drives, sum(len(calls))::BIGINT AS n_plays,
       list(struct_pack(drive_id, plays := calls) ORDER BY first_seq) AS drives
FROM possessions
GROUP BY game_id
