WITH lists AS (
    SELECT response_id, competition_code, list(entity_id) AS ids,
        list(DISTINCT season_id) AS seasons
    FROM response_elements
    WHERE resource = 'matches'
    GROUP BY ALL
)
SELECT
    response_id,
    lists.competition_code,
    max(len(ids)) AS n_received,
    count(match_id) AS n_stored,
    count(*) FILTER (NOT list_contains(ids, match_id)) AS n_stale,
    coalesce(list(match_id ORDER BY match_id) FILTER (NOT list_contains(ids, match_id)), [])
        AS stale_ids,
    n_stale > 5 AS refused
FROM lists
LEFT JOIN stg_matches AS held
    ON held.competition_code = lists.competition_code AND list_contains(seasons, season_id)
GROUP BY response_id, lists.competition_code
