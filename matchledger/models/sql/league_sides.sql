SELECT *
FROM fact_team_matches
WHERE stage = 'REGULAR_SEASON'
    AND season_id IS NOT NULL
    AND kickoff_utc IS NOT NULL
    AND team_id <> opponent_team_id
