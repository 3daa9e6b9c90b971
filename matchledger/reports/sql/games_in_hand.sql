WITH compared AS (
    SELECT *, max(played) OVER (PARTITION BY competition_code, season_id, matchday) AS most_played
    FROM fact_standings
)
SELECT
    competition_code, season_id, matchday, team_id, as_of_date, played, most_played,
    most_played - played AS games_in_hand,
    points,
    points + 3 * (most_played - played) AS possible_points,
    position
FROM compared
WHERE played < most_played
