WITH arguments AS (
    SELECT
        run_id,
        season_year,
        coalesce(
            nullif(list_distinct([upper(code) FOR code IN competition_args]), []),
            (SELECT list(competition_code) FROM competitions)
        ) AS codes,
        [
            name FOR name IN ['teams', 'matches', 'standings']
            IF coalesce(len(endpoint_args), 0) = 0 OR list_contains(endpoint_args, name)
        ] AS endpoints
    FROM run_requests
),
expected AS (
    SELECT
        run_id,
        code,
        code IN (SELECT competition_code FROM competitions) AS is_known,
        [concat_ws('_', code, name, season_year) || '.json' FOR name IN endpoints] AS files
    FROM (SELECT *, unnest(codes) AS code FROM arguments)
),
landed AS (SELECT run_id, list(file_name) AS names FROM api_responses GROUP BY run_id)
SELECT
    run_id,
    coalesce(bool_and(is_known), true) AS accepted,
    coalesce(list(code ORDER BY code) FILTER (NOT is_known), []) AS unknown_codes,
    if(accepted, count(code), 0) AS n_competitions,
    if(accepted, coalesce(sum(len(files)), 0), 0)::BIGINT AS n_files,
    if(accepted, coalesce(sum(len(list_intersect(files, names))), 0), 0)::BIGINT AS n_landed,
    n_files - n_landed AS n_missing
FROM run_requests
LEFT JOIN expected USING (run_id)
LEFT JOIN landed USING (run_id)
GROUP BY run_id
