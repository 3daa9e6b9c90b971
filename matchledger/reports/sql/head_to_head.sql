SELECT
    team_id AS team_a,
    opponent_team_id AS team_b,
    count(*) AS n_meetings,
    count(*) FILTER (goal_difference > 0) AS a_wins,
    count(*) FILTER (goal_difference = 0) AS draws,
    count(*) FILTER (goal_difference < 0) AS b_wins,
    sum(goals_for)::BIGINT AS a_goals,
    sum(goals_against)::BIGINT AS b_goals,
    last(match_id ORDER BY kickoff_utc, match_id) AS last_match_id,
    max(kickoff_utc) AS last_kickoff_utc
FROM league_sides
WHERE has_result AND goal_difference IS NOT NULL AND team_id < opponent_team_id
GROUP BY ALL
