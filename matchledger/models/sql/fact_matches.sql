WITH worth (winner, to_home, to_away) AS (
    VALUES ('HOME_TEAM', 3, 0), ('DRAW', 1, 1), ('AWAY_TEAM', 0, 3)
),
flagged AS (SELECT *, status IN ('FINISHED', 'AWARDED') AS has_result FROM stg_matches)
SELECT
    match_id, competition_code, season_id, home_team_id, away_team_id, kickoff_date, stage,
    group_name, status, matchday, kickoff_utc, winner, duration,
    home_score_ft, away_score_ft, home_score_ht, away_score_ht,
    home_score_ft + away_score_ft AS total_goals_ft,
    if(has_result IS NOT FALSE, to_home, NULL) AS home_points,
    if(has_result IS NOT FALSE, to_away, NULL) AS away_points,
    has_result,
    _loaded_at
FROM flagged
LEFT JOIN worth USING (winner)
