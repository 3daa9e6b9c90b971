WITH paths AS (
    SELECT
        competition_code, season_id, team_id,
        list(position ORDER BY matchday) AS places,
        list(matchday ORDER BY matchday) AS matchdays
    FROM fact_standings
    GROUP BY ALL
)
SELECT
    competition_code, season_id, team_id,
    len(places) AS n_snapshots,
    list_min(places) AS best_position,
    list_max(places) AS worst_position,
    places[-1] AS last_position,
    len([place FOR place IN places IF place = 1]) AS snapshots_on_top,
    matchdays[list_position(places, 1)] AS first_top_matchday,
    list_max([0] || [places[i] - places[i + 1] FOR i IN range(1, len(places))]) AS biggest_climb,
    list_max([0] || [places[i + 1] - places[i] FOR i IN range(1, len(places))]) AS biggest_fall
FROM paths
