WITH lines AS (
    SELECT
        run_id, finished_at,
        unnest(string_split(failures, chr(10))) AS line,
        generate_subscripts(string_split(failures, chr(10)), 1) AS place
    FROM load_runs
)
SELECT
    split_part(line, '/', 1) AS competition_code,
    split_part(split_part(line, '/', 2), ':', 1) AS endpoint,
    count(*) AS n_failures,
    count(DISTINCT run_id) AS n_runs,
    min(finished_at) AS first_failed_at,
    max(finished_at) AS last_failed_at,
    last(substr(line, strpos(line, ':') + 2) ORDER BY finished_at, run_id, place) AS last_message
FROM lines
WHERE regexp_matches(line, '^[A-Z0-9]+/(teams|matches|standings): ')
GROUP BY ALL
