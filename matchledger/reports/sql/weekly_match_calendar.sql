WITH games AS (
    SELECT
        *,
        date_trunc('week', kickoff_date)::DATE AS week_start,
        if(has_result, total_goals_ft, NULL) AS scored
    FROM fact_matches
    WHERE kickoff_date IS NOT NULL
),
weeks AS (
    SELECT
        competition_code,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
            AS week_start
    FROM games
    GROUP BY competition_code
)
SELECT
    competition_code, week_start,
    count(match_id) AS n_matches,
    count(*) FILTER (isodow(kickoff_date) > 5) AS n_weekend,
    count(scored) AS n_scored,
    coalesce(sum(scored), 0)::BIGINT AS goals,
    sum(sum(scored)) OVER four_weeks / sum(count(scored)) OVER four_weeks AS goals_per_match_4w
FROM weeks
LEFT JOIN games USING (competition_code, week_start)
GROUP BY competition_code, week_start
WINDOW four_weeks AS (PARTITION BY competition_code ORDER BY week_start ROWS 3 PRECEDING)
