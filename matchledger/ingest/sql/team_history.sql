WITH seen AS (
    SELECT team_id, [team_name, venue, club_colors, website] AS state, _loaded_at AS seen_at,
        0 AS source, 0 AS response_id
    FROM stg_teams
    UNION ALL
    SELECT entity_id, payload ->> ['$.name', '$.venue', '$.clubColors', '$.website'],
        run_started_at, 1, response_id
    FROM response_elements
    WHERE resource = 'teams'
    QUALIFY entry_index = max(entry_index) OVER (PARTITION BY response_id, entity_id)
),
starts AS (
    SELECT *
    FROM seen
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY team_id ORDER BY source, seen_at, response_id)
)
SELECT
    team_id,
    row_number() OVER team::INT AS version_no,
    state[1] AS team_name, state[2] AS venue, state[3] AS club_colors, state[4] AS website,
    seen_at AS valid_from,
    lead(seen_at) OVER team AS valid_to,
    lead(team_id) OVER team IS NULL AS is_current
FROM starts
WINDOW team AS (PARTITION BY team_id ORDER BY source, seen_at, response_id)
