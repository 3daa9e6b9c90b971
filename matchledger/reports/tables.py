"""Reports on fact_standings. Rows are cumulative, so reports select snapshots, never sum them."""

from datetime import date

from pyspark.sql import DataFrame, Window

from matchledger.functions.expressions import named_columns, over
from matchledger.functions.rules import SIDE_METRICS, WIN_POINTS
from matchledger.models.standings import get_latest_snapshot
from matchledger.operators.hot_keys import join_summary
from matchledger.schemas import (
    FACT_STANDINGS,
    SEASON_KEY,
    TEAM_FIRST_SEASON_KEY,
    SNAPSHOT_KEY,
    TEAM_SEASON_KEY,
)


def enrich_standings(
    snapshot: DataFrame, competitions: DataFrame, seasons: DataFrame, teams: DataFrame
) -> DataFrame:
    """Add dimension names and points behind the leader. Expects one snapshot per season."""
    season_summary = (
        snapshot.groupBy(*SEASON_KEY)
        .agg(*named_columns(leading_points="max(points)"))
        .join(competitions, "competition_code", "left")
        .join(seasons.select(*SEASON_KEY, "season_label"), list(SEASON_KEY), "left")
    )
    return (
        join_summary(snapshot, season_summary, SEASON_KEY)
        .join(teams.select("team_id", "team_name"), "team_id", "left")
        .select(
            *TEAM_SEASON_KEY,
            "competition_name",
            "season_label",
            "team_name",
            "matchday",
            "as_of_date",
            "position",
            "played",
            "won",
            "drawn",
            "lost",
            "goal_difference",
            "points",
            *named_columns(points_behind="leading_points - points"),
        )
    )


def get_standings_as_of(standings: DataFrame, as_of_date: date) -> DataFrame:
    """Return each season's standings as of a date, omitting seasons with no snapshot by then."""
    return get_latest_snapshot(standings.where(f"as_of_date <= DATE '{as_of_date}'"))


def get_month_end_standings(standings: DataFrame) -> DataFrame:
    """Return the standings as of each month end, from a season's first month to its last."""
    matchday_window = Window.partitionBy(*TEAM_FIRST_SEASON_KEY).orderBy("matchday")
    month_start_expr = "trunc(as_of_date, 'MONTH')"
    months_valid_expr = f"coalesce(int(months_between(trunc(next_date, 'MONTH'), {month_start_expr})), 1)"
    return (
        standings.select("*", *over(matchday_window, next_date="lead(as_of_date)"))
        .where("(next_date > last_day(as_of_date)) IS NOT FALSE")
        .select(
            "*",
            *named_columns(months_on=f"explode(sequence(0, {months_valid_expr} - 1))"),
        )
        .select(
            *SEASON_KEY,
            *named_columns(on_date="last_day(add_months(as_of_date, months_on))"),
            "team_id",
            "matchday",
            "as_of_date",
            "played",
            "goal_difference",
            "points",
            "position",
        )
    )


def games_in_hand(standings: DataFrame) -> DataFrame:
    """Return the teams with games in hand at each snapshot and their points if they win them all."""
    max_played = standings.groupBy(*SNAPSHOT_KEY).agg(
        *named_columns(most_played="max(played)")
    )
    return (
        join_summary(standings, max_played, SNAPSHOT_KEY)
        .where("played < most_played")
        .selectExpr(
            *SNAPSHOT_KEY,
            "team_id",
            "as_of_date",
            "played",
            "most_played",
            "most_played - played AS games_in_hand",
            "points",
            f"points + {WIN_POINTS} * (most_played - played) AS possible_points",
            "position",
        )
    )


def summarize_position_history(standings: DataFrame) -> DataFrame:
    """Summarize position range, snapshots in first place and biggest moves per team and season."""
    matchday_window = Window.partitionBy(*TEAM_FIRST_SEASON_KEY).orderBy("matchday")
    return (
        standings.select("*", *over(matchday_window, previous="lag(position)"))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            *named_columns(
                n_snapshots="count(*)",
                best_position="min(position)",
                worst_position="max(position)",
                last_position="max_by(position, matchday)",
                snapshots_on_top="count_if(position = 1)",
                first_top_matchday="min(if(position = 1, matchday, NULL))",
                biggest_climb="greatest(max(previous - position), 0)",
                biggest_fall="greatest(max(position - previous), 0)",
            )
        )
    )


def get_pre_match_positions(
    league_matches: DataFrame, standings: DataFrame
) -> DataFrame:
    """Return both teams' positions in the latest snapshot before each match's kickoff date.

    The snapshot is strictly earlier, so it never includes the match's own result.
    """
    season_snapshots = (
        standings.select(*SNAPSHOT_KEY, "as_of_date")
        .distinct()
        .groupBy(*SEASON_KEY)
        .agg(
            *named_columns(
                snapshots="sort_array(collect_list(struct(as_of_date, matchday)), false)"
            )
        )
    )
    prior_snapshot_expr = (
        "get(filter(snapshots, snapshot -> snapshot.as_of_date < kickoff_date), 0)"
    )
    fixtures = league_matches.select(
        "match_id", *SEASON_KEY, "kickoff_date", "home_team_id", "away_team_id"
    )
    enriched_fixtures = (
        join_summary(fixtures, season_snapshots, SEASON_KEY, "left")
        .selectExpr("*", f"inline(array({prior_snapshot_expr}))")
        .drop("snapshots")
    )
    for side in ("home", "away"):
        side_exprs = [
            f"{name} AS {side}_{name}" for name in ("team_id", "position", "points")
        ]
        side_standings = standings.selectExpr(*SNAPSHOT_KEY, *side_exprs)
        enriched_fixtures = enriched_fixtures.join(
            side_standings, [f"{side}_team_id", *SNAPSHOT_KEY], "left"
        )
    return enriched_fixtures.selectExpr(
        "match_id",
        "kickoff_date",
        "matchday AS snapshot_matchday",
        "as_of_date",
        "home_position",
        "home_points",
        "away_position",
        "away_points",
    )


def diff_standings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added, removed and changed rows; `in_past` flags changes to historical snapshots."""
    key = list(FACT_STANDINGS.key)
    comparison_expr = f"struct(as_of_date, position, {', '.join(SIDE_METRICS)})"
    diff_df = (
        old_df.selectExpr(*key, f"{comparison_expr} AS old")
        .join(new_df.selectExpr(*key, f"{comparison_expr} AS new"), key, "full")
        .where("NOT old <=> new")
    )
    current_matchdays = old_df.groupBy(*SEASON_KEY).agg(
        *named_columns(current_matchday="max(matchday)")
    )
    output_exprs = {
        f"{version}_{name}": f"{version}.{name}"
        for name in ("as_of_date", "played", "points", "position")
        for version in ("old", "new")
    }
    change_kind_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return join_summary(diff_df, current_matchdays, SEASON_KEY, "left").select(
        *key,
        *named_columns(
            change_kind=change_kind_expr,
            in_past="(matchday < current_matchday) IS TRUE",
            **output_exprs,
        ),
    )
