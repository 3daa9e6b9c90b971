WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY kickoff_utc, match_id) AS game
    FROM league_sides
),
pairs AS (
    SELECT
        competition_code,
        season_id AS later,
        lag(season_id) OVER (PARTITION BY competition_code ORDER BY min(kickoff_utc), season_id)
            AS earlier
    FROM league_sides
    GROUP BY competition_code, season_id
),
movers AS (
    SELECT
        competition_code, later, earlier, team_id,
        min(season_id) = later AS is_new,
        if(is_new, min(game) - 1, max(game) + 1) AS game
    FROM pairs
    JOIN numbered USING (competition_code)
    WHERE earlier IS NOT NULL AND season_id IN (earlier, later)
    GROUP BY competition_code, later, earlier, team_id
    HAVING count(DISTINCT season_id) = 1
)
SELECT
    movers.competition_code, later AS season_id, team_id, earlier AS previous_season_id,
    if(is_new, 'joined', 'left') AS movement,
    numbered.competition_code AS other_competition_code
FROM movers
LEFT JOIN numbered USING (team_id, game)
