-- The teams, matches and standings lines of the valid responses, skipped lines included.
WITH entries AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS entry,
        (generate_subscripts(elements, 1) - 1)::INT AS entry_index
    FROM parsed_responses
    WHERE verdict = 'valid'
),
tables AS (
    SELECT *, if(resource = 'standings', entry -> '$.table[*]', [entry]) AS lines FROM entries
),
lines AS (
    SELECT *, unnest(lines) AS payload, (generate_subscripts(lines, 1) - 1)::INT AS line_index
    FROM tables
)
SELECT
    response_id, run_id, run_started_at, file_name, competition_code, resource, season_year,
    entry_index, line_index, payload,
    TRY_CAST(regexp_extract(
        payload ->> if(resource = 'standings', '$.team.id', '$.id'), '^-?\d+$'
    ) AS BIGINT) AS entity_id,
    if(
        resource = 'standings',
        season_id,
        TRY_CAST(regexp_extract(payload ->> '$.season.id', '^-?\d+$') AS BIGINT)
    ) AS season_id,
    coalesce(matchday, 0) AS matchday,
    if(resource = 'standings', entry ->> '$.type', '') AS standing_type
FROM lines
