WITH survivors AS (
    SELECT *
    FROM response_elements
    SEMI JOIN response_cache USING (response_id)
    WHERE entity_id IS NOT NULL AND standing_type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY resource, entity_id, if(
            resource = 'standings', (competition_code, season_id, matchday, standing_type), NULL
        )
        ORDER BY season_year DESC NULLS FIRST, file_name DESC, entry_index DESC, line_index DESC
    ) = 1
),
files AS (SELECT competition_code, count(*) AS n_files FROM response_cache GROUP BY ALL)
SELECT
    competition_code,
    n_files,
    count(*) FILTER (resource = 'teams') AS n_teams,
    count(*) FILTER (resource = 'matches') AS n_matches,
    count(*) FILTER (resource = 'matches' AND (payload ->> '$.status') IN ('FINISHED', 'AWARDED'))
        AS n_results,
    count(*) FILTER (resource = 'standings') AS n_standings,
    count(DISTINCT season_id) FILTER (resource = 'matches') AS n_seasons
FROM files
LEFT JOIN survivors USING (competition_code)
GROUP BY ALL
