WITH teams AS (
    SELECT
        competition_code, season_id, team_id,
        coalesce(sum(points) FILTER (has_result), 0)::BIGINT AS earned,
        avg(coalesce(points, 0)) FILTER (has_result) AS per_game,
        max(earned) OVER (PARTITION BY competition_code, season_id) AS best
    FROM league_sides
    GROUP BY competition_code, season_id, team_id
)
SELECT
    competition_code, season_id, team_id,
    earned AS points,
    count(*) AS n_open,
    count(*) FILTER (is_home) AS n_open_home,
    earned + 3 * count(*) AS max_points,
    max_points >= best AS can_reach_leader,
    avg(rivals.per_game) AS opponent_points_per_game
FROM league_sides
JOIN teams USING (competition_code, season_id, team_id)
JOIN (SELECT competition_code, season_id, team_id AS opponent_team_id, per_game FROM teams) rivals
    USING (competition_code, season_id, opponent_team_id)
WHERE coalesce(status, '') NOT IN ('FINISHED', 'AWARDED', 'CANCELLED')
GROUP BY competition_code, season_id, team_id, earned, best
