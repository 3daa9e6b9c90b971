WITH leads AS (
    SELECT side.*, (home_score_ht - away_score_ht) * if(is_home, 1, -1) AS at_half
    FROM league_sides AS side
    JOIN fact_matches USING (match_id)
)
SELECT
    competition_code, season_id, team_id,
    count(*) AS n_games,
    count(*) FILTER (at_half > 0) AS led_at_half,
    count(*) FILTER (at_half < 0) AS trailed_at_half,
    count(*) FILTER (at_half < 0 AND result = 'W') AS comeback_wins,
    3 * comeback_wins + count(*) FILTER (at_half < 0 AND result = 'D') AS points_recovered,
    3 * count(*) FILTER (at_half > 0 AND result = 'L')
        + 2 * count(*) FILTER (at_half > 0 AND result = 'D') AS points_dropped
FROM leads
WHERE has_result AND result IS NOT NULL AND at_half IS NOT NULL
GROUP BY competition_code, season_id, team_id
