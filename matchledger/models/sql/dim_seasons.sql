SELECT
    season_id,
    competition_code,
    CASE
        WHEN year(min(season_start_date)) = year(min(season_end_date))
            THEN strftime(min(season_start_date), '%Y')
        ELSE strftime(min(season_start_date), '%Y/') || strftime(min(season_end_date), '%y')
    END AS season_label,
    min(season_start_date) AS season_start_date,
    min(season_end_date) AS season_end_date,
    max(season_current_matchday) AS current_matchday
FROM stg_matches
GROUP BY season_id, competition_code
