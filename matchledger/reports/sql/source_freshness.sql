WITH midnights AS (
    SELECT unnest(generate_series(
        min(finished_at)::DATE + 1, max(finished_at)::DATE + 4, INTERVAL 1 DAY
    )) AS checked_at
    FROM load_runs
)
SELECT
    checked_at,
    max(finished_at) AS last_success_at,
    (epoch_us(checked_at) - epoch_us(last_success_at)) / 1e6 / 3600 AS age_hours,
    CASE
        WHEN age_hours IS NULL OR age_hours > 72 THEN 'error'
        WHEN age_hours > 26 THEN 'warn'
        ELSE 'pass'
    END AS state
FROM midnights
LEFT JOIN load_runs ON status = 'success' AND finished_at <= checked_at
GROUP BY checked_at
