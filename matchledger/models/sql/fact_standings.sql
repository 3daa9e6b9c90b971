-- Every result is held against every snapshot of its season: slow, but plainly right.
WITH stamped AS (
    SELECT *, max(_loaded_at) OVER (PARTITION BY competition_code, season_id) AS stamp
    FROM league_sides
),
paired AS (
    SELECT side.* EXCLUDE (matchday), day.matchday, as_of_date, kickoff_date <= as_of_date AS counts
    FROM stamped AS side
    JOIN snapshot_dates AS day USING (competition_code, season_id)
    WHERE has_result AND as_of_date IS NOT NULL
),
lines AS (
    SELECT
        competition_code, season_id, team_id, matchday, as_of_date, stamp,
        count(*) FILTER (counts)::INT AS played,
        count(*) FILTER (counts AND goal_difference > 0)::INT AS won,
        count(*) FILTER (counts AND goal_difference = 0)::INT AS drawn,
        count(*) FILTER (counts AND goal_difference < 0)::INT AS lost,
        coalesce(sum(goals_for) FILTER (counts), 0)::INT AS goals_for,
        coalesce(sum(goals_against) FILTER (counts), 0)::INT AS goals_against,
        coalesce(sum(points) FILTER (counts), 0)::INT AS points
    FROM paired
    GROUP BY ALL
)
SELECT
    * EXCLUDE (stamp, points),
    goals_for - goals_against AS goal_difference,
    points,
    rank() OVER by_merit::INT AS position,
    stamp AS _loaded_at
FROM lines
WINDOW by_merit AS (
    PARTITION BY competition_code, season_id, matchday
    ORDER BY [points, goals_for - goals_against, goals_for] DESC
)
