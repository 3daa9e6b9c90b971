SELECT
    game.match_id, competition_code, season_id, game.matchday, game.kickoff_date,
    min(day.matchday) FILTER (day.as_of_date >= game.kickoff_date) AS snapshot_matchday,
    (max(game.kickoff_date - day.median_date) FILTER (day.matchday = game.matchday))::INT
        AS days_from_round,
    abs(days_from_round) > 3 AS off_schedule
FROM league_sides AS game
LEFT JOIN snapshot_dates AS day USING (competition_code, season_id)
WHERE game.is_home AND game.has_result
GROUP BY 1, 2, 3, 4, 5
