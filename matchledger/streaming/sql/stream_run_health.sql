WITH placed AS (
    SELECT
        *,
        time_bucket(INTERVAL 6 HOUR, finished_at) - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM load_runs
)
SELECT
    period_start,
    period_start + INTERVAL 24 HOUR AS period_end,
    count(*) AS n_runs,
    count(*) FILTER (status <> 'success') AS n_failed,
    n_failed / n_runs AS failure_rate,
    coalesce(sum(rows_changed) FILTER (status = 'success'), 0)::BIGINT AS rows_changed,
    coalesce(sum(rows_deleted) FILTER (status = 'success'), 0)::BIGINT AS rows_deleted,
    NOT bool_or(status = 'success') AS alert
FROM placed
GROUP BY period_start
