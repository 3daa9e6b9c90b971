SELECT
    competition_code, team_id,
    count(*) FILTER (is_home) AS home_played,
    coalesce(sum(goals_for) FILTER (is_home), 0)::BIGINT AS home_goals_for,
    coalesce(sum(goals_against) FILTER (is_home), 0)::BIGINT AS home_goals_against,
    coalesce(sum(points) FILTER (is_home), 0)::BIGINT AS home_points,
    count(*) FILTER (NOT is_home) AS away_played,
    coalesce(sum(goals_for) FILTER (NOT is_home), 0)::BIGINT AS away_goals_for,
    coalesce(sum(goals_against) FILTER (NOT is_home), 0)::BIGINT AS away_goals_against,
    coalesce(sum(points) FILTER (NOT is_home), 0)::BIGINT AS away_points,
    home_points / nullif(sum(points), 0) AS home_points_share
FROM league_sides
WHERE has_result
GROUP BY competition_code, team_id
