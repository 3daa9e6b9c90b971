WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM raw_matches
)
SELECT
    match_id,
    competition_code,
    TRY_CAST(regexp_extract(doc ->> '$.season.id', '^-?\d+$') AS BIGINT) AS season_id,
    TRY_CAST(regexp_extract(doc ->> '$.season.startDate', '^\d{4}-\d\d-\d\d$') AS DATE)
        AS season_start_date,
    TRY_CAST(regexp_extract(doc ->> '$.season.endDate', '^\d{4}-\d\d-\d\d$') AS DATE)
        AS season_end_date,
    TRY_CAST(regexp_extract(doc ->> '$.season.currentMatchday', '^-?\d+$') AS INT)
        AS season_current_matchday,
    try_strptime(doc ->> '$.utcDate', '%Y-%m-%dT%H:%M:%SZ') AS kickoff_utc,
    doc ->> '$.stage' AS stage,
    doc ->> '$.group' AS group_name,
    TRY_CAST(regexp_extract(doc ->> '$.matchday', '^-?\d+$') AS INT) AS matchday,
    TRY_CAST(regexp_extract(doc ->> '$.homeTeam.id', '^-?\d+$') AS BIGINT) AS home_team_id,
    doc ->> '$.homeTeam.name' AS home_team_name,
    TRY_CAST(regexp_extract(doc ->> '$.awayTeam.id', '^-?\d+$') AS BIGINT) AS away_team_id,
    doc ->> '$.awayTeam.name' AS away_team_name,
    doc ->> '$.score.winner' AS winner,
    doc ->> '$.score.duration' AS duration,
    TRY_CAST(regexp_extract(doc ->> '$.score.fullTime.home', '^-?\d+$') AS INT) AS home_score_ft,
    TRY_CAST(regexp_extract(doc ->> '$.score.fullTime.away', '^-?\d+$') AS INT) AS away_score_ft,
    TRY_CAST(regexp_extract(doc ->> '$.score.halfTime.home', '^-?\d+$') AS INT) AS home_score_ht,
    TRY_CAST(regexp_extract(doc ->> '$.score.halfTime.away', '^-?\d+$') AS INT) AS away_score_ht,
    _source_file,
    _loaded_at,
    regexp_replace(doc ->> '$.status', '(?s)^\d{4}-\d\d-\d\d.*', 'SCHEDULED') AS status,
    doc ->> '$.status' AS status_raw,
    kickoff_utc::DATE AS kickoff_date
FROM documents
