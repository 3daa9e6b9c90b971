SELECT
    competition_code, season_id, team_id, competition_name, season_label, team_name, matchday,
    as_of_date, position, played, won, drawn, lost, goal_difference, points,
    max(points) OVER (PARTITION BY competition_code, season_id) - points AS points_behind
FROM latest_standings
LEFT JOIN competitions USING (competition_code)
LEFT JOIN dim_seasons USING (competition_code, season_id)
LEFT JOIN dim_teams USING (team_id)
