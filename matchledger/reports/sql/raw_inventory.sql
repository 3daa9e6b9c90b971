WITH teams AS (
    SELECT competition_code, count(*) AS n, max(_loaded_at) AS stamp FROM raw_teams GROUP BY ALL
),
games AS (
    SELECT competition_code, count(*) AS n, max(_loaded_at) AS stamp,
        count(DISTINCT season_id) AS seasons
    FROM stg_matches
    GROUP BY ALL
),
lines AS (
    SELECT competition_code, count(*) AS n, max(_loaded_at) AS stamp FROM raw_standings GROUP BY ALL
)
SELECT
    competition_code,
    listed IS NOT NULL AS in_scope,
    coalesce(teams.n, 0) AS n_teams,
    coalesce(games.n, 0) AS n_matches,
    coalesce(lines.n, 0) AS n_standings,
    coalesce(seasons, 0) AS n_seasons,
    greatest(teams.stamp, games.stamp, lines.stamp) AS last_loaded_at
FROM (SELECT competition_code, true AS listed FROM competitions)
FULL JOIN teams USING (competition_code)
FULL JOIN games USING (competition_code)
FULL JOIN lines USING (competition_code)
