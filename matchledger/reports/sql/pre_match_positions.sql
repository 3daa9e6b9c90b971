WITH chosen AS (
    SELECT
        match_id, competition_code, season_id, kickoff_date,
        team_id AS home_id, opponent_team_id AS away_id,
        arg_max(day.matchday, (as_of_date, day.matchday)) FILTER (as_of_date < kickoff_date)
            AS snapshot_matchday,
        max(as_of_date) FILTER (as_of_date < kickoff_date) AS as_of_date
    FROM league_sides
    LEFT JOIN snapshot_dates AS day USING (competition_code, season_id)
    WHERE is_home
    GROUP BY ALL
)
SELECT
    match_id, kickoff_date, snapshot_matchday, chosen.as_of_date,
    max(position) FILTER (team_id = home_id) AS home_position,
    max(points) FILTER (team_id = home_id) AS home_points,
    max(position) FILTER (team_id = away_id) AS away_position,
    max(points) FILTER (team_id = away_id) AS away_points
FROM chosen
LEFT JOIN (SELECT *, matchday AS snapshot_matchday FROM fact_standings)
    USING (competition_code, season_id, snapshot_matchday)
GROUP BY ALL
