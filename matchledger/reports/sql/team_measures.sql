SELECT
    competition_code, season_id, team_id,
    count(*) AS n_fixtures,
    count(*) FILTER (has_result) AS played,
    count(*) FILTER (has_result AND goal_difference > 0) AS won,
    count(*) FILTER (has_result AND goal_difference = 0) AS drawn,
    count(*) FILTER (has_result AND goal_difference < 0) AS lost,
    coalesce(sum(goals_for) FILTER (has_result), 0)::BIGINT AS goals_for,
    coalesce(sum(goals_against) FILTER (has_result), 0)::BIGINT AS goals_against,
    coalesce(sum(points) FILTER (has_result), 0)::BIGINT AS points,
    count(*) FILTER (has_result AND goals_against = 0) AS clean_sheets,
    avg(coalesce(points, 0)) FILTER (has_result) AS points_per_game
FROM fact_team_matches
WHERE season_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY ALL
