SELECT game_id, play_seq, year AS season,
       if(kickoff_play <> 1 AND rush + pass = 1, 1, 0) AS scrimmage,
       if(period BETWEEN 1 AND 4 AND abs(score_diff) > [43, 37, 27, 22][period], 1, 0) AS garbage,
       if((down = 1 AND yards_gained > 0.5::DOUBLE * distance)
          OR (down = 2 AND yards_gained > 0.7::DOUBLE * distance)
          OR (down IN (3, 4) AND yards_gained >= distance), 1, 0) AS success,
       if(pass = 1, success, NULL) AS success_pass, if(rush = 1, success, NULL) AS success_rush,
       if(pass = 1 AND NOT isnan(epa), epa, NULL) AS epa_pass,
       if(rush = 1 AND NOT isnan(epa), epa, NULL) AS epa_rush,
       (yards_gained < 0)::INT AS tfl, fumble_vec AS fumb, (play_type LIKE '%Inte%')::INT AS intercep,
       (play_text LIKE '%broke%')::INT AS pbreak, firstd_by_yards AS first_down
FROM plays
