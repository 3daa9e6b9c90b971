WITH months AS (
    SELECT
        competition_code, season_id,
        unnest(generate_series(
            date_trunc('month', min(as_of_date)), max(as_of_date), INTERVAL 1 MONTH
        )) AS month
    FROM fact_standings
    GROUP BY competition_code, season_id
)
SELECT
    competition_code, season_id, last_day(month) AS on_date, team_id, matchday, as_of_date,
    played, goal_difference, points, position
FROM months
JOIN fact_standings USING (competition_code, season_id)
WHERE as_of_date <= last_day(month)
QUALIFY rank() OVER (
    PARTITION BY competition_code, season_id, month ORDER BY as_of_date DESC, matchday DESC
) = 1
