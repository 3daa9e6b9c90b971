WITH runs AS (
    SELECT *, (started_at + INTERVAL 10 MINUTE)::DATE AS night, status = 'success' AS ok
    FROM load_runs
),
nights AS (
    SELECT unnest(generate_series(min(night), max(night), INTERVAL 1 DAY))::DATE AS night FROM runs
)
SELECT
    night,
    count(run_id) AS n_runs,
    count(*) FILTER (ok) AS n_success,
    n_runs - n_success AS n_failed,
    coalesce(sum(rows_received) FILTER (ok), 0)::BIGINT AS rows_received,
    coalesce(sum(rows_changed) FILTER (ok), 0)::BIGINT AS rows_changed,
    coalesce(sum(rows_deleted) FILTER (ok), 0)::BIGINT AS rows_deleted,
    min(finished_at) FILTER (ok) AS first_success_at,
    CASE WHEN n_success > 0 THEN 'ok' WHEN n_runs > 0 THEN 'failed' ELSE 'missed' END AS outcome
FROM nights
LEFT JOIN runs USING (night)
GROUP BY night
