WITH listed AS (
    SELECT
        competition_code, season_id, matchday,
        count(*) AS n_fixtures,
        count(*) FILTER (has_result) AS n_results,
        list(kickoff_date ORDER BY kickoff_date) FILTER (has_result) AS dates
    FROM league_sides
    WHERE is_home
    GROUP BY ALL
),
matchdays AS (
    SELECT
        *,
        n_results > n_fixtures / 2 AS is_played,
        dates[(n_results + 1) // 2] AS median_date,
        list_max([day FOR day IN dates IF day <= dates[(n_results + 1) // 2] + 3]) AS round_end_date
    FROM listed
)
SELECT
    own.* EXCLUDE (dates),
    CASE sign(own.matchday - max(other.matchday) FILTER (other.is_played))
        WHEN 0 THEN max(other.dates[-1])
        WHEN -1 THEN coalesce(
            max(other.round_end_date) FILTER (other.is_played AND other.matchday <= own.matchday),
            min(other.dates[1]) - 1
        )
    END AS as_of_date
FROM matchdays AS own
JOIN matchdays AS other USING (competition_code, season_id)
WHERE own.matchday IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
