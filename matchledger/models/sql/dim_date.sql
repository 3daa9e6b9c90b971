WITH bounds AS (
    SELECT season_start_date AS low, season_end_date AS high FROM dim_seasons
    UNION ALL
    SELECT kickoff_date, kickoff_date FROM stg_matches
),
days AS (
    SELECT unnest(generate_series(min(low), max(high), INTERVAL 1 DAY))::DATE AS date_day
    FROM bounds
)
SELECT
    date_day,
    year(date_day)::INT AS year,
    quarter(date_day)::INT AS quarter,
    month(date_day)::INT AS month,
    strftime(date_day, '%B') AS month_name,
    date_day - (day(date_day) - 1)::INT AS month_start,
    isodow(date_day)::INT AS iso_day_of_week,
    strftime(date_day, '%A') AS day_name,
    day_name IN ('Saturday', 'Sunday') AS is_weekend,
    date_day - (iso_day_of_week - 1) AS week_start
FROM days
