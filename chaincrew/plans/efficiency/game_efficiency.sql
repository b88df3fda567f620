WITH scrimmage AS (
    SELECT * REPLACE (if(isnan(epa), NULL, epa) AS epa), year AS season,
           offense_play AS offense, defense_play AS defense,
           if(period BETWEEN 1 AND 4 AND abs(score_diff) > [43, 37, 27, 22][period], 1, 0) AS garbage,
           if((down = 1 AND yards_gained > 0.5::DOUBLE * distance)
              OR (down = 2 AND yards_gained > 0.7::DOUBLE * distance)
              OR (down IN (3, 4) AND yards_gained >= distance), 1, 0) AS worked,
           (play_type LIKE '%Inte%')::INT + (play_text LIKE '%broke%')::INT AS back_havoc,
           (yards_gained < 0)::INT + fumble_vec AS front_havoc
    FROM plays
    WHERE kickoff_play <> 1 AND rush + pass = 1
), shared AS (
    SELECT *, avg(garbage) OVER w AS garbage_share, sum(garbage) OVER w AS garbage_plays
    FROM scrimmage
    WINDOW w AS (PARTITION BY game_id, offense, defense, season, week)
), counted AS (
    SELECT *, row_number() OVER (
        PARTITION BY game_id, offense, defense, season, week, drive_id ORDER BY game_id, play_seq) = 1 AS opens
    FROM shared
    WHERE garbage = 0
)
SELECT game_id, offense, defense, season, week, count(*) AS n,
       coalesce(sum(epa), 0) AS epa_tot, epa_tot / n AS epapp,
       coalesce(sum(epa) FILTER (rush = 1), 0) AS epa_rush_tot,
       coalesce(sum(epa) FILTER (pass = 1), 0) AS epa_pass_tot,
       avg(epa) FILTER (rush = 1) AS epapp_rush, avg(epa) FILTER (pass = 1) AS epapp_pass,
       avg(epa) FILTER (worked = 1) AS explosiveness, sum(worked)::BIGINT AS success, success / n AS sr,
       count(*) FILTER (worked = 1 AND pass = 1) AS success_pass, sum(pass)::BIGINT AS n_pass,
       success_pass / nullif(n_pass, 0) AS sr_pass,
       count(*) FILTER (worked = 1 AND rush = 1) AS success_rush, sum(rush)::BIGINT AS n_rush,
       success_rush / nullif(n_rush, 0) AS sr_rush,
       if(count(back_havoc) = n, sum(back_havoc), NULL) / nullif(n_pass, 0) AS db_havoc,
       if(count(front_havoc) = n, sum(front_havoc), NULL) / nullif(n_rush, 0) AS f7_havoc,
       if(count(back_havoc + front_havoc) = n, avg(back_havoc + front_havoc), NULL) AS havoc,
       if(havoc IS NULL, NULL, sum(back_havoc + front_havoc))::BIGINT AS havoc_tot,
       count(*) FILTER (opens) AS n_drive, coalesce(sum(td_play), 0)::BIGINT AS tds,
       tds / n_drive AS td_rate, if(count(turnover) = n, sum(turnover), NULL) / n_drive AS to_rate,
       if(count(firstd_by_yards) = n, sum(firstd_by_yards), NULL)::BIGINT AS first_downs,
       first_downs / n AS first_down_rate,
       if(count(yards_gained) = n, sum(yards_gained), NULL)::BIGINT AS yards, yards / n AS ypp,
       avg(distance) AS avg_distance,
       coalesce(sum(drive_start_yards_to_goal) FILTER (opens), 0)::BIGINT AS available_yards,
       coalesce(sum(drive_start_yards_to_goal - drive_end_yards_to_goal) FILTER (opens), 0)::BIGINT
           AS drive_yards,
       drive_yards / nullif(available_yards, 0) AS available_yard_perc,
       coalesce(sum(penalty_flag), 0)::BIGINT AS penalty, penalty / n AS penalty_rate,
       max(garbage_share) AS garbage_rate, max(garbage_plays)::BIGINT AS n_garbage,
       avg(epa) FILTER (epa > 0) AS exp_epa_tot
FROM counted
GROUP BY game_id, offense, defense, season, week
