SELECT *
FROM fact_standings
QUALIFY rank() OVER (PARTITION BY competition_code, season_id ORDER BY matchday DESC) = 1
