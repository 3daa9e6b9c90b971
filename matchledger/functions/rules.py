"""Football business rules as SQL expressions over typed match and per-team match columns.

Points are derived from the source's `winner` field, while wins, draws and losses are derived from
the scores. They are computed independently so that a data quality check can detect mismatches.
"""

WIN_POINTS = 3
DRAW_POINTS = 1
# A match with more total goals than this is treated as a source data error.
MAX_MATCH_GOALS = 12

# Statuses that indicate a final result. Scores alone are not enough, as live matches have them too.
RESULT_STATUSES = ("FINISHED", "AWARDED")

IS_REGULAR_SEASON = "stage = 'REGULAR_SEASON' AND season_id IS NOT NULL"
IS_LEAGUE_MATCH = (
    f"{IS_REGULAR_SEASON} AND kickoff_utc IS NOT NULL AND home_team_id != away_team_id"
)
IS_OPEN = "has_result IS NOT TRUE AND NOT status <=> 'CANCELLED'"
HAS_SCORES = "home_score_ft IS NOT NULL AND away_score_ft IS NOT NULL"
MATCH_GOALS = "bigint(home_score_ft) + away_score_ft"

# One match result's contribution to a team's row in the standings.
SIDE_METRICS = {
    "played": "1",
    "won": "int(result <=> 'W')",
    "drawn": "int(result <=> 'D')",
    "lost": "int(result <=> 'L')",
    "goals_for": "coalesce(goals_for, 0)",
    "goals_against": "coalesce(goals_against, 0)",
    "points": "coalesce(points, 0)",
}
# Sort keys for the standings, all descending.
TABLE_ORDER = ("points", "goal_difference", "goals_for")


def is_result(status_col: str = "status") -> str:
    """Return a SQL predicate for whether the status is final; null if the status is null."""
    return f"{status_col} IN {RESULT_STATUSES}"


def repaired_status(status_col: str) -> str:
    """Return SQL that replaces a date-like status with 'SCHEDULED'.

    The source sometimes sends a future match's kickoff time in the status field.
    """
    return rf"if({status_col} RLIKE r'^\d{{4}}-\d{{2}}-\d{{2}}', 'SCHEDULED', {status_col})"


def points_of(side: str, opponent: str) -> str:
    """Return SQL for the points awarded to `side` based on `winner`.

    Evaluates to null if `has_result` is false or `winner` is missing.
    """
    points = (
        f"CASE winner WHEN '{side}' THEN {WIN_POINTS} WHEN 'DRAW' THEN {DRAW_POINTS} "
        f"WHEN '{opponent}' THEN 0 END"
    )
    return f"if(has_result IS FALSE, NULL, {points})"


def outcome(goals_for: str, goals_against: str) -> str:
    """Return SQL that derives W, D or L from the scores; null if either score is null."""
    return (
        f"CASE WHEN {goals_for} > {goals_against} THEN 'W' "
        f"WHEN {goals_for} = {goals_against} THEN 'D' "
        f"WHEN {goals_for} < {goals_against} THEN 'L' END"
    )


def outcome_points(result: str) -> str:
    """Return SQL that maps an outcome to points, for reports based only on scores."""
    return f"CASE {result} WHEN 'W' THEN {WIN_POINTS} WHEN 'D' THEN {DRAW_POINTS} ELSE 0 END"
