WITH sides AS (
    SELECT p.*, season_type, if(side = 'home', home_pregame_elo, away_pregame_elo) AS rating
    FROM $team_perspectives AS p JOIN games USING (game_id)
), openings AS (
    SELECT season, team,
           first(rating ORDER BY season_type <> 'regular', week, game_id, side DESC)
               FILTER (rating IS NOT NULL) AS elo
    FROM sides
    GROUP BY season, team
), rated AS (
    SELECT DISTINCT openings.*, if(isnan(talent), NULL, talent) AS known
    FROM openings LEFT JOIN team_talent ON year = season AND school = team
), nearest AS (
    SELECT t.season, t.team, d.known AS borrowed
    FROM rated AS t JOIN rated AS d ON t.known IS NULL AND d.known IS NOT NULL AND t.elo + d.elo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.season, t.team ORDER BY abs(t.elo - d.elo), d.season, d.team) <= 5
)
SELECT season, team, elo, coalesce(known, avg(borrowed)) AS talent, count(borrowed) > 0 AS was_imputed
FROM rated LEFT JOIN nearest USING (season, team)
GROUP BY season, team, elo, known
