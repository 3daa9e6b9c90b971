"""Reports over each team's match sequence, ordered by kickoff time and then match ID."""

from pyspark.sql import DataFrame

from matchledger.functions.expressions import named_columns, total
from matchledger.functions.rules import outcome, outcome_points
from matchledger.models.facts import (
    filter_decided_matches,
    filter_scored_matches,
    unpivot_team_sides,
)
from matchledger.operators.hot_keys import join_summary
from matchledger.operators.ordered import with_neighbours, with_running_counts
from matchledger.schemas import SEASON_KEY, TEAM_FIRST_SEASON_KEY, TEAM_SEASON_KEY
from matchledger.sources.scratch import materialize

MATCH_ORDER = ("kickoff_utc", "match_id")
FORM_GAMES = 5
MAX_SHORT_REST_DAYS = 3
MAX_NORMAL_REST_DAYS = 8

# The condition a team's result must meet to extend each type of streak.
_STREAK_CONDITIONS = {
    "win": "result = 'W'",
    "unbeaten": "result != 'L'",
    "losing": "result = 'L'",
    "drawing": "result = 'D'",
}


def team_form(league_matches: DataFrame, n_games: int = FORM_GAMES) -> DataFrame:
    """Return each team's last `n_games` outcomes in the season after every match, newest first."""
    team_matches = unpivot_team_sides(filter_scored_matches(league_matches)).select(
        *MATCH_ORDER,
        *TEAM_SEASON_KEY,
        *named_columns(margin="bigint(goals_for) - goals_against"),
    )
    lag_specs = {f"margin_{offset}": ("margin", offset) for offset in range(1, n_games)}
    margin_columns = ["margin", *lag_specs]
    outcome_exprs = [outcome(margin, "0") for margin in margin_columns]
    goal_difference_expr = " + ".join(
        f"coalesce({margin}, 0)" for margin in margin_columns
    )
    lagged_df = with_neighbours(
        team_matches, TEAM_FIRST_SEASON_KEY, MATCH_ORDER, **lag_specs
    )
    return lagged_df.select(
        "match_id",
        "team_id",
        *SEASON_KEY,
        "kickoff_utc",
        *named_columns(
            n_games=" + ".join(
                f"int({margin} IS NOT NULL)" for margin in margin_columns
            ),
            form=f"concat_ws(',', {', '.join(outcome_exprs)})",
            form_points=" + ".join(map(outcome_points, outcome_exprs)),
            form_goal_difference=f"try_cast({goal_difference_expr} AS int)",
        ),
    )


def aggregate_by_rest_band(league_matches: DataFrame) -> DataFrame:
    """Aggregate team performance by competition and in-season rest band (short, normal or long)."""
    team_matches = unpivot_team_sides(filter_decided_matches(league_matches)).select(
        *MATCH_ORDER, *TEAM_SEASON_KEY, "kickoff_date", "points"
    )
    rest_band_expr = (
        f"CASE WHEN rest <= {MAX_SHORT_REST_DAYS} THEN 'short' "
        f"WHEN rest <= {MAX_NORMAL_REST_DAYS} THEN 'normal' ELSE 'long' END"
    )
    return (
        with_neighbours(
            team_matches,
            TEAM_FIRST_SEASON_KEY,
            MATCH_ORDER,
            previous=("kickoff_date", 1),
        )
        .where("previous IS NOT NULL")
        .select("*", *named_columns(rest="datediff(kickoff_date, previous)"))
        .groupBy("competition_code", *named_columns(rest_band=rest_band_expr))
        .agg(
            *named_columns(
                n_sides="count(*)", mean_rest_days="avg(rest)", points=total("points")
            )
        )
        .select("*", *named_columns(points_per_game="points / n_sides"))
    )


def _find_streaks(league_matches: DataFrame) -> DataFrame:
    """Find each team's streaks by grouping on a running count of breaks (gaps and islands)."""
    team_matches = unpivot_team_sides(filter_scored_matches(league_matches)).select(
        "team_id", *MATCH_ORDER, "result"
    )
    break_conditions = {
        streak_type: f"NOT {condition}"
        for streak_type, condition in _STREAK_CONDITIONS.items()
    }
    stack_args = ", ".join(
        f"'{streak_type}', {streak_type}, {condition}"
        for streak_type, condition in _STREAK_CONDITIONS.items()
    )
    return (
        with_running_counts(
            team_matches, ["team_id"], MATCH_ORDER, game="true", **break_conditions
        )
        .selectExpr(
            "*",
            f"stack({len(_STREAK_CONDITIONS)}, {stack_args}) AS (kind, breaks, extends)",
        )
        .where("extends")
        .groupBy("team_id", "kind", "breaks")
        .agg(
            *named_columns(
                length="count(*)", start="date(min(kickoff_utc))", last_game="max(game)"
            )
        )
    )


def compute_team_streaks(league_matches: DataFrame) -> DataFrame:
    """Compute each team's current and longest winning/unbeaten/losing streaks across seasons."""
    longest_streak_exprs = {
        f"longest_{streak_type}_run": f"max(if(kind = '{streak_type}', length, 0))"
        for streak_type in ("win", "unbeaten", "losing")
    }
    current_streak_expr = (
        "max_by(struct(kind, length), last_game) FILTER (WHERE kind != 'unbeaten')"
    )
    return (
        _find_streaks(league_matches)
        .groupBy("team_id")
        .agg(
            *named_columns(
                n_games="max(last_game)",
                **longest_streak_exprs,
                win_run_start="min_by(start, struct(-length, start)) FILTER (WHERE kind = 'win')",
                current=current_streak_expr,
            )
        )
        .selectExpr(
            "* EXCEPT (current)",
            "decode(current.kind, 'win', 'W', 'drawing', 'D', 'losing', 'L') AS current_outcome",
            "current.length AS current_run",
        )
    )


def _get_season_memberships(league_matches: DataFrame) -> DataFrame:
    """Return each team-season with the competitions of the matches just before and after it."""
    team_matches = unpivot_team_sides(league_matches).select(
        *MATCH_ORDER, *TEAM_SEASON_KEY
    )
    lag_lead_specs = {
        "before": ("competition_code", 1),
        "after": ("competition_code", -1),
    }
    sort_key = f"struct({', '.join(MATCH_ORDER)})"
    return (
        with_neighbours(team_matches, ["team_id"], MATCH_ORDER, **lag_lead_specs)
        .groupBy(*TEAM_FIRST_SEASON_KEY)
        .agg(
            *named_columns(
                first_kickoff="min(kickoff_utc)",
                came_from=f"min_by(before, {sort_key})",
                went_to=f"max_by(after, {sort_key})",
            )
        )
    )


def compute_season_turnover(league_matches: DataFrame) -> DataFrame:
    """Find teams that joined or left a competition between seasons, with origin or destination."""
    memberships = materialize(_get_season_memberships(league_matches))
    seasons = with_neighbours(
        memberships.groupBy(*SEASON_KEY).agg(
            *named_columns(opening="min(first_kickoff)")
        ),
        ["competition_code"],
        ["opening", "season_id"],
        previous=("season_id", 1),
        following=("season_id", -1),
    )
    # Emit 'joined' and 'left' per membership. Teams with both in a transition stayed, so drop them.
    movements_expr = """stack(2,
        previous, season_id, 'joined', came_from,
        season_id, following, 'left', went_to
    ) AS (previous_season_id, season_id, movement, other)"""
    return (
        join_summary(memberships, seasons, SEASON_KEY)
        .selectExpr("competition_code", "team_id", movements_expr)
        .dropna(subset=["previous_season_id", "season_id"])
        .groupBy(*TEAM_SEASON_KEY, "previous_season_id")
        .agg(
            *named_columns(
                n="count(*)",
                movement="max(movement)",
                other_competition_code="max(other)",
            )
        )
        .where("n = 1")
        .drop("n")
    )
