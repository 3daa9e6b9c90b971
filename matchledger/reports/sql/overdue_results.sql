WITH timed AS (SELECT *, max(_loaded_at) OVER () AS latest FROM fact_matches)
SELECT
    match_id, competition_code, season_id, matchday, kickoff_utc, status,
    (latest::DATE - kickoff_date)::INT AS days_overdue,
    total_goals_ft IS NOT NULL AS has_score
FROM timed
WHERE kickoff_utc + INTERVAL 72 HOUR < latest
    AND coalesce(status, '') NOT IN ('FINISHED', 'AWARDED', 'CANCELLED')
