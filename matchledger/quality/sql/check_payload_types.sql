WITH expected (table_name, kind, paths) AS (
    VALUES
        ('raw_matches', 'bigint', ['season.id', 'homeTeam.id', 'awayTeam.id']),
        ('raw_matches', 'int', [
            'season.currentMatchday', 'matchday', 'score.fullTime.home', 'score.fullTime.away',
            'score.halfTime.home', 'score.halfTime.away'
        ]),
        ('raw_matches', 'date', ['season.startDate', 'season.endDate']),
        ('raw_matches', 'time', ['utcDate']),
        ('raw_teams', 'int', ['founded']),
        ('raw_standings', 'int', [
            'position', 'playedGames', 'won', 'draw', 'lost', 'points', 'goalsFor', 'goalsAgainst',
            'goalDifference'
        ])
),
texts AS (SELECT *, content ->> '$' AS text FROM payload_fields)
SELECT texts.table_name, competition_code, path, count(*) AS n_rows
FROM texts
LEFT JOIN expected ON expected.table_name = texts.table_name AND list_contains(paths, path)
WHERE path = '$' OR text IS NOT NULL AND CASE kind
    WHEN 'bigint' THEN TRY_CAST(regexp_extract(text, '^-?\d+$') AS BIGINT) IS NULL
    WHEN 'int' THEN TRY_CAST(regexp_extract(text, '^-?\d+$') AS INT) IS NULL
    WHEN 'date' THEN TRY_CAST(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
    WHEN 'time' THEN try_strptime(text, '%Y-%m-%dT%H:%M:%SZ') IS NULL
END
GROUP BY ALL
