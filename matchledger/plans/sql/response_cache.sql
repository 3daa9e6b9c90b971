SELECT
    file_name, competition_code, resource, season_year, response_id, run_started_at,
    count(*) FILTER (verdict = 'valid') OVER (PARTITION BY file_name) AS n_valid,
    count(*) FILTER (verdict NOT IN ('valid', 'not_found')) OVER newer AS n_rejected_since
FROM parsed_responses
WINDOW newer AS (PARTITION BY file_name ORDER BY run_started_at DESC, response_id DESC)
QUALIFY verdict = 'valid' AND count(*) FILTER (verdict = 'valid') OVER newer = 1
