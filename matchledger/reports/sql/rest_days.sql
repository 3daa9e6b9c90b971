WITH rests AS (
    SELECT
        competition_code,
        coalesce(points, 0) AS earned,
        kickoff_date - lag(kickoff_date) OVER (
            PARTITION BY competition_code, season_id, team_id ORDER BY kickoff_utc, match_id
        ) AS rest
    FROM league_sides
    WHERE has_result
)
SELECT
    competition_code,
    CASE WHEN rest >= 9 THEN 'long' WHEN rest >= 4 THEN 'normal' ELSE 'short' END AS rest_band,
    count(*) AS n_sides,
    avg(rest) AS mean_rest_days,
    sum(earned)::BIGINT AS points,
    avg(earned) AS points_per_game
FROM rests
WHERE rest IS NOT NULL
GROUP BY ALL
