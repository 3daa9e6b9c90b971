SELECT 'dim_competitions' AS model, competition_code AS key_text, NULL::TIMESTAMP AS _loaded_at
FROM listed_competitions
UNION ALL
SELECT 'dim_teams', team_id::VARCHAR, NULL FROM dim_teams
UNION ALL
SELECT 'dim_seasons', season_id::VARCHAR, NULL FROM dim_seasons
UNION ALL
SELECT 'dim_date', date_day::VARCHAR, NULL FROM dim_date
UNION ALL
SELECT 'fact_matches', match_id::VARCHAR, _loaded_at FROM fact_matches
UNION ALL
SELECT 'fact_team_matches', concat(match_id, '|', team_id), _loaded_at FROM fact_team_matches
UNION ALL
SELECT
    'fact_standings',
    concat(competition_code, '|', season_id, '|', team_id, '|', matchday),
    _loaded_at
FROM fact_standings
