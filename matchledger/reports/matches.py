"""Reports over fact_matches."""

from pyspark.sql import Column, DataFrame, Window

from matchledger.functions.expressions import named_columns, over, total
from matchledger.functions.rules import HAS_SCORES, IS_OPEN, MATCH_GOALS
from matchledger.models.dimensions import calendar_attribute_exprs
from matchledger.models.facts import filter_scored_matches
from matchledger.operators.frames import broadcast_if_small
from matchledger.operators.hot_keys import join_summary
from matchledger.schemas import SEASON_KEY

OVERDUE_HOURS = 72
TREND_WEEKS = 4


def compute_match_measures(matches: DataFrame) -> DataFrame:
    """Compute goals per match and home/draw/away rates by season, by competition and overall."""
    outcome_operators = {"home_win": ">", "draw": "=", "away_win": "<"}
    count_exprs = {
        name: f"count_if(home_score_ft {op} away_score_ft)"
        for name, op in outcome_operators.items()
    }
    return (
        filter_scored_matches(matches.where("season_id IS NOT NULL"))
        .groupBy(*SEASON_KEY)
        .agg(*named_columns(n="count(*)", goals=f"sum({MATCH_GOALS})", **count_exprs))
        .rollup(*SEASON_KEY)
        .agg(
            *named_columns(
                grain="elt(int(grouping_id() + 1), 'season', 'competition', NULL, 'all')",
                n_results="sum(n)",
                total_goals="sum(goals)",
                goals_per_match="sum(goals) / sum(n)",
                **{
                    f"{name}_rate": f"sum({name}) / sum(n)"
                    for name in outcome_operators
                },
            )
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def build_star_report(
    matches: DataFrame,
    competitions: DataFrame,
    seasons: DataFrame,
    dates: DataFrame,
    teams: DataFrame,
) -> DataFrame:
    """Left join matches to all dimensions, leaving nulls where a dimension row is missing."""
    season_labels = seasons.where("season_id IS NOT NULL").select(
        *SEASON_KEY, "season_label"
    )
    kickoff_dates = dates.selectExpr(
        "date_day AS kickoff_date", "day_name", "is_weekend", "week_start"
    )
    home_teams = teams.selectExpr(
        "team_id AS home_team_id", "team_name AS home_team_name", "venue"
    )
    away_teams = teams.selectExpr(
        "team_id AS away_team_id", "team_name AS away_team_name"
    )
    return (
        join_summary(matches, broadcast_if_small(season_labels), SEASON_KEY, "left")
        .join(competitions, "competition_code", "left")
        .join(broadcast_if_small(kickoff_dates), "kickoff_date", "left")
        .join(home_teams, "home_team_id", "left")
        .join(away_teams, "away_team_id", "left")
        .selectExpr(
            "match_id",
            "competition_name",
            "season_label",
            "kickoff_date",
            "day_name",
            "is_weekend",
            "week_start",
            "home_team_name",
            "away_team_name",
            "venue",
            "status",
            "home_score_ft",
            "away_score_ft",
        )
    )


def build_weekly_calendar(matches: DataFrame) -> DataFrame:
    """Return gap-filled weekly match and goal counts per competition, with a trailing average."""
    calendar_exprs = calendar_attribute_exprs("kickoff_date")
    agg_exprs = {
        "n_matches": "count(*)",
        "n_weekend": f"count_if({calendar_exprs['is_weekend']})",
        "n_scored": f"count_if(has_result AND {HAS_SCORES})",
        "goals": total(f"if(has_result, {MATCH_GOALS}, 0)"),
    }
    competition_window = Window.partitionBy("competition_code")
    trailing_window = competition_window.orderBy("week_start").rowsBetween(
        1 - TREND_WEEKS, 0
    )
    week_range_expr = (
        "sequence(week, coalesce(date_sub(next_week, 7), week), INTERVAL 7 DAYS)"
    )
    return (
        matches.where("kickoff_date IS NOT NULL")
        .groupBy("competition_code", *named_columns(week=calendar_exprs["week_start"]))
        .agg(*named_columns(**agg_exprs))
        .select("*", *over(competition_window.orderBy("week"), next_week="lead(week)"))
        .select("*", *named_columns(week_start=f"explode({week_range_expr})"))
        .select(
            "competition_code",
            "week_start",
            *named_columns(
                **{name: f"if(week_start = week, {name}, 0)" for name in agg_exprs}
            ),
        )
        .select(
            "*",
            *over(
                trailing_window,
                recent_goals="sum(goals)",
                recent_scored="sum(n_scored)",
            ),
        )
        .select(
            "*",
            *named_columns(
                goals_per_match_4w="try_divide(recent_goals, recent_scored)"
            ),
        )
        .drop("recent_goals", "recent_scored")
    )


def find_overdue_results(matches: DataFrame, as_of: Column) -> DataFrame:
    """Find undecided, non-cancelled matches with kickoff more than OVERDUE_HOURS before `as_of`."""
    return (
        matches.where(IS_OPEN)
        .withColumn("checked_at", as_of)
        .where(f"kickoff_utc < checked_at - INTERVAL {OVERDUE_HOURS} HOURS")
        .select(
            "match_id",
            *SEASON_KEY,
            "matchday",
            "kickoff_utc",
            "status",
            *named_columns(
                days_overdue="datediff(date(checked_at), kickoff_date)",
                has_score=HAS_SCORES,
            ),
        )
    )
