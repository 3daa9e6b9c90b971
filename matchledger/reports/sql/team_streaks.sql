WITH histories AS (
    SELECT
        team_id,
        string_agg(result, '' ORDER BY kickoff_utc, match_id) AS story,
        list(kickoff_date ORDER BY kickoff_utc, match_id) AS days
    FROM league_sides
    WHERE has_result AND result IS NOT NULL
    GROUP BY team_id
),
runs AS (
    SELECT
        *,
        list_max([len(run) FOR run IN regexp_split_to_array(story, '[DL]')]) AS wins,
        list_max([len(run) FOR run IN regexp_split_to_array(story, 'L')]) AS unbeaten,
        list_max([len(run) FOR run IN regexp_split_to_array(story, '[WD]')]) AS losses
    FROM histories
)
SELECT
    team_id,
    len(story) AS n_games,
    wins AS longest_win_run,
    unbeaten AS longest_unbeaten_run,
    losses AS longest_losing_run,
    if(wins > 0, days[strpos(story, repeat('W', wins))], NULL) AS win_run_start,
    right(story, 1) AS current_outcome,
    len(story) - len(rtrim(story, right(story, 1))) AS current_run
FROM runs
