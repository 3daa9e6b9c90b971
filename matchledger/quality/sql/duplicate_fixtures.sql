SELECT
    competition_code, season_id, team_id AS home_team_id, opponent_team_id AS away_team_id,
    count(*) AS n_matches,
    list(match_id ORDER BY match_id) AS match_ids,
    count(*) FILTER (has_result) AS n_results,
    count(DISTINCT kickoff_utc) = 1 AS same_kickoff
FROM league_sides
WHERE is_home
GROUP BY ALL
HAVING n_matches > 1
