WITH sums AS (
    SELECT
        competition_code, season_id, team_id, matchday, standing_type,
        unnest(['games', 'points', 'goal_difference']) AS problem,
        unnest([played_games, points, goal_difference])::BIGINT AS found_value,
        unnest([won + draw + lost, 3 * won + draw, goals_for - goals_against])::BIGINT
            AS expected_value
    FROM stg_standings
)
SELECT * FROM sums WHERE coalesce(found_value <> expected_value, true)
