SELECT
    match_id, competition_name, season_label, kickoff_date, day_name, is_weekend, week_start,
    hosts.team_name AS home_team_name, guests.team_name AS away_team_name, hosts.venue,
    status, home_score_ft, away_score_ft
FROM fact_matches
LEFT JOIN listed_competitions USING (competition_code)
LEFT JOIN dim_seasons USING (competition_code, season_id)
LEFT JOIN dim_date ON date_day = kickoff_date
LEFT JOIN dim_teams AS hosts ON hosts.team_id = home_team_id
LEFT JOIN dim_teams AS guests ON guests.team_id = away_team_id
