SELECT row_number() OVER (ORDER BY finished_at DESC, run_id)::INT AS recency, *
FROM load_runs
QUALIFY recency <= 5
