WITH named AS (
    SELECT DISTINCT
        *,
        regexp_extract(
            file_name, '^([A-Z0-9]+)_(teams|matches|standings)(?:_(\d{4}))?\.json$',
            ['code', 'resource', 'year']
        ) AS part
    FROM api_responses
),
opened AS (
    SELECT
        * EXCLUDE (body, part),
        nullif(part.code, '') AS competition_code,
        nullif(part.resource, '') AS resource,
        nullif(part.year, '')::INT AS season_year,
        CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS doc
    FROM named
),
listed AS (
    SELECT
        *,
        if(json_type(doc -> resource) = 'ARRAY', (doc -> resource) -> '$[*]', NULL) AS elements,
        doc ->> if(resource = 'teams', '$.count', '$.resultSet.count') AS declared,
        TRY_CAST(regexp_extract(doc ->> '$.season.id', '^-?\d+$') AS BIGINT) AS season_id,
        TRY_CAST(regexp_extract(doc ->> '$.season.currentMatchday', '^-?\d+$') AS INT) AS matchday
    FROM opened
)
SELECT
    * EXCLUDE (doc, declared),
    CASE
        WHEN resource IS NULL THEN 'stray_file'
        WHEN http_status = 404 THEN 'not_found'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN elements IS NULL THEN 'no_list'
        WHEN resource = 'standings' THEN if(coalesce(season_id, 0) = 0, 'no_season', 'valid')
        WHEN len(elements) = 0 THEN 'empty_list'
        WHEN TRY_CAST(regexp_extract(declared, '^-?\d+$') AS BIGINT) <> len(elements)
            THEN 'count_mismatch'
        WHEN list_bool_or([
            TRY_CAST(regexp_extract(element ->> '$.id', '^-?\d+$') AS BIGINT) IS NULL
            FOR element IN elements
        ]) THEN 'missing_id'
        ELSE 'valid'
    END AS verdict
FROM listed
