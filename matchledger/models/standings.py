"""League standings after every matchday, as of the snapshot dates computed in `matchdays`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns, over
from matchledger.functions.rules import IS_LEAGUE_MATCH, SIDE_METRICS, TABLE_ORDER
from matchledger.models.facts import (
    filter_league_matches,
    filter_decided_matches,
    unpivot_team_sides,
)
from matchledger.models.matchdays import (
    build_calendar_from_counts,
    count_daily_matches,
    build_matchday_calendar,
)
from matchledger.operators.frames import broadcast_if_small
from matchledger.operators.hot_keys import join_summary, split_hot_keys
from matchledger.operators.ordered import with_shared_rank
from matchledger.schemas import (
    FACT_STANDINGS,
    SEASON_KEY,
    TEAM_FIRST_SEASON_KEY,
    SNAPSHOT_KEY,
    TEAM_SEASON_KEY,
)
from matchledger.sources.scratch import materialize

# A season with more matches than this is treated as a hot key and distributed across tasks.
MAX_TASK_MATCHES = 100_000

_SIDE_COLUMNS = ("team_id", "score_ft", "points")
_SUM_EXPRS = {name: f"sum({name})" for name in SIDE_METRICS}
_GOAL_DIFFERENCE_EXPR = "goals_for - goals_against AS goal_difference"


def select_standings_input(matches: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter to league matches and select the columns needed for standings, plus `extra_columns`."""
    side_columns = [
        f"{side}_{name}" for side in ("home", "away") for name in _SIDE_COLUMNS
    ]
    match_columns = [*SNAPSHOT_KEY, "kickoff_date", "has_result", "_loaded_at"]
    return filter_league_matches(matches).select(
        *extra_columns, *match_columns, *side_columns
    )


def _select_team_metrics(league_matches: DataFrame, *extra_columns: str) -> DataFrame:
    return unpivot_team_sides(filter_decided_matches(league_matches)).select(
        *extra_columns, "team_id", *named_columns(**SIDE_METRICS)
    )


def _compute_running_totals(metrics: DataFrame) -> DataFrame:
    """Compute each team's running totals within a season. Each row is valid until `next_date`."""
    team_window = Window.partitionBy(*TEAM_FIRST_SEASON_KEY).orderBy("kickoff_date")
    return metrics.select(
        *TEAM_SEASON_KEY,
        "kickoff_date",
        *over(team_window, step="row_number()", next_date="lead(kickoff_date)"),
        *over(team_window.rowsBetween(Window.unboundedPreceding, 0), **_SUM_EXPRS),
    )


def _select_snapshots(calendar: DataFrame) -> DataFrame:
    return calendar.where("matchday <= last_played").select(
        *SNAPSHOT_KEY, "as_of_date", "_loaded_at"
    )


def _filter_totals_as_of(totals_with_snapshots: DataFrame) -> DataFrame:
    """Keep the running totals valid on each snapshot date, or zeros before a team's first result.

    These filters are pushed into the join condition, so it emits one row per team and snapshot.
    """
    has_started = "kickoff_date <= as_of_date"
    total_exprs = {name: f"if({has_started}, {name}, 0)" for name in SIDE_METRICS}
    return (
        totals_with_snapshots.where(f"{has_started} OR step = 1")
        .where("next_date IS NULL OR as_of_date < next_date")
        .select(
            *SNAPSHOT_KEY,
            "team_id",
            "as_of_date",
            "_loaded_at",
            *named_columns(**total_exprs),
        )
        .selectExpr("*", _GOAL_DIFFERENCE_EXPR)
    )


def _build_unskewed_standings(league_matches: DataFrame, n_tasks: int) -> DataFrame:
    """Build standings for seasons that fit in one task, reusing one partitioning for all steps."""
    league_matches = league_matches.repartition(n_tasks, *SEASON_KEY)
    running_totals = _compute_running_totals(
        _select_team_metrics(league_matches, *SEASON_KEY, "kickoff_date")
    )
    snapshots = _select_snapshots(
        build_calendar_from_counts(count_daily_matches(league_matches))
    )
    snapshot_totals = _filter_totals_as_of(
        running_totals.join(snapshots.hint("shuffle_hash"), list(SEASON_KEY))
    )
    snapshot_window = Window.partitionBy("season_id", "matchday", "competition_code")
    return snapshot_totals.select(
        "*",
        *over(snapshot_window.orderBy(*map(F.desc, TABLE_ORDER)), position="rank()"),
    )


def _build_skewed_standings(league_matches: DataFrame) -> DataFrame:
    """Build standings without sending a whole season, snapshot or team's matches to one task."""
    metrics = _select_team_metrics(league_matches, *SEASON_KEY, "kickoff_date")
    running_totals = _compute_running_totals(
        metrics.groupBy(*TEAM_SEASON_KEY, "kickoff_date").agg(
            *named_columns(**_SUM_EXPRS)
        )
    )
    snapshots = broadcast_if_small(
        _select_snapshots(build_matchday_calendar(league_matches))
    )
    snapshot_totals = _filter_totals_as_of(
        join_summary(running_totals, snapshots, SEASON_KEY)
    )
    return with_shared_rank(snapshot_totals, SNAPSHOT_KEY, TABLE_ORDER, "position")


def _downcast_totals(totals: DataFrame) -> DataFrame:
    """Cast the bigint totals to int. Overflows become null and are reported by
    `overflowed_figures`, so a single outlier score doesn't fail the build."""
    metric_columns = [*SIDE_METRICS, "goal_difference"]
    return totals.withColumns(
        {name: F.expr(f"try_cast({name} AS int)") for name in metric_columns}
    )


def build_standings_fact(
    league_matches: DataFrame, max_task_matches: int = MAX_TASK_MATCHES
) -> DataFrame:
    """Build fact_standings: one row per snapshot and team with a result that season.

    Teams tied on points, goal difference and goals share a position. `league_matches` is read
    several times, so it should be materialized.
    """
    split = split_hot_keys(league_matches, SEASON_KEY, max_task_matches)
    standings = _build_unskewed_standings(split.ordinary, split.n_tasks)
    if split.hot is not None:
        standings = standings.unionByName(_build_skewed_standings(split.hot))
    return _downcast_totals(standings).selectExpr(*FACT_STANDINGS.columns)


def compute_team_totals(league_matches: DataFrame) -> DataFrame:
    """Sum each team's metrics over all its results in a season."""
    totals = (
        _select_team_metrics(league_matches, *SEASON_KEY)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*named_columns(**_SUM_EXPRS))
    )
    return totals.selectExpr("*", _GOAL_DIFFERENCE_EXPR)


def compute_current_totals(league_matches: DataFrame) -> DataFrame:
    """Compute the latest fact_standings snapshot without positions, skipping earlier snapshots."""
    latest_snapshots = _select_snapshots(
        build_matchday_calendar(league_matches).where("matchday = last_played")
    )
    return _downcast_totals(
        join_summary(compute_team_totals(league_matches), latest_snapshots, SEASON_KEY)
    )


def with_positions(totals: DataFrame) -> DataFrame:
    """Add league positions to `totals`, which has one row per season and team."""
    return _downcast_totals(
        with_shared_rank(totals, SEASON_KEY, TABLE_ORDER, "position")
    )


def get_latest_snapshot(standings: DataFrame) -> DataFrame:
    """Return each season's latest matchday snapshot. Snapshots are cumulative, so never sum them."""
    latest_matchdays = standings.groupBy(*SEASON_KEY).agg(
        *named_columns(matchday="max(matchday)")
    )
    return join_summary(standings, latest_matchdays, SNAPSHOT_KEY, "semi")


def find_stale_seasons(matches: DataFrame, existing_standings: DataFrame) -> DataFrame:
    """Find seasons whose `existing_standings` are out of date with `matches`.

    A changed match has a `_loaded_at` after the standings' watermark. A deleted match leaves no
    timestamp, so it is detected by comparing the team result count with the sum of `played` in the
    latest snapshot.
    """
    match_stats = (
        matches.where("season_id IS NOT NULL")
        .groupBy(*SEASON_KEY)
        .agg(
            *named_columns(
                newest="max(_loaded_at)",
                sides_now=f"2 * count_if(has_result AND {IS_LEAGUE_MATCH})",
            )
        )
    )
    standings_stats = (
        existing_standings.groupBy(*SNAPSHOT_KEY)
        .agg(*named_columns(sides="sum(played)"))
        .groupBy(*SEASON_KEY)
        .agg(*named_columns(sides_built="max_by(sides, matchday)"))
    )
    watermark = existing_standings.selectExpr(
        "coalesce(max(_loaded_at), TIMESTAMP_NTZ '1900-01-01')"
    ).scalar()
    return (
        match_stats.join(standings_stats, list(SEASON_KEY), "full")
        .withColumn("has_newer_rows", F.col("newest") > watermark)
        .select(*SEASON_KEY, "has_newer_rows", "sides_now", "sides_built")
        .fillna({"has_newer_rows": False, "sides_now": 0, "sides_built": 0})
        .where("has_newer_rows OR sides_now != sides_built")
    )


def build_standings_for_seasons(matches: DataFrame, seasons: DataFrame) -> DataFrame:
    """Build fact_standings for the given seasons only."""
    season_matches = join_summary(
        select_standings_input(matches), seasons.select(*SEASON_KEY), SEASON_KEY, "semi"
    )
    return build_standings_fact(materialize(season_matches))
