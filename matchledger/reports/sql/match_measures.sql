SELECT
    CASE grouping(competition_code, season_id)
        WHEN 0 THEN 'season' WHEN 1 THEN 'competition' ELSE 'all'
    END AS grain,
    competition_code,
    season_id,
    count(*) AS n_results,
    sum(total_goals_ft)::BIGINT AS total_goals,
    avg(total_goals_ft) AS goals_per_match,
    avg((home_score_ft > away_score_ft)::INT) AS home_win_rate,
    avg((home_score_ft = away_score_ft)::INT) AS draw_rate,
    avg((home_score_ft < away_score_ft)::INT) AS away_win_rate
FROM fact_matches
WHERE has_result AND season_id IS NOT NULL AND total_goals_ft IS NOT NULL
GROUP BY ROLLUP (competition_code, season_id)
HAVING count(*) > 0
