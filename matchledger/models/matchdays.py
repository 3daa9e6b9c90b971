"""Snapshot dates for each matchday's standings.

Matchday numbers don't guarantee chronological order: matches can be postponed by months or brought
forward. Each snapshot therefore includes all results up to its date, regardless of their matchday.
Past snapshots don't change when a postponed match is eventually played.
"""

from pyspark.sql import DataFrame, Window

from matchledger.functions.expressions import let, named_columns, over
from matchledger.models.facts import filter_decided_matches
from matchledger.operators.hot_keys import join_summary
from matchledger.schemas import SEASON_KEY, SNAPSHOT_KEY

# A result is on schedule if it is at most this many days from its matchday's median date.
ON_SCHEDULE_DAYS = 3


def count_daily_matches(league_matches: DataFrame) -> DataFrame:
    """Count matches per matchday and result date, giving few rows per season for any team count."""
    return league_matches.groupBy(
        *SNAPSHOT_KEY, *named_columns(played_on="if(has_result, kickoff_date, NULL)")
    ).agg(*named_columns(n="count(*)", loaded="max(_loaded_at)"))


def _aggregate_matchday_progress(daily_counts: DataFrame) -> DataFrame:
    """Aggregate match counts and dates per matchday, including the null matchday."""
    lower_median = """aggregate(
        days,
        struct(0L AS n, date(NULL) AS played_on),
        (seen, day) -> if(2 * seen.n < n_results, struct(seen.n + day.n AS n, day.played_on), seen)
    ).played_on"""
    on_schedule = (
        f"filter(days.played_on, day -> day <= date_add(median, {ON_SCHEDULE_DAYS}))"
    )
    aggregates = named_columns(
        n_fixtures="sum(n)",
        n_results="sum(if(played_on IS NULL, 0, n))",
        days="sort_array(collect_list(if(played_on IS NULL, NULL, struct(played_on, n))))",
        first_result="min(played_on)",
        last_result="max(played_on)",
        loaded="max(loaded)",
    )
    derived_columns = named_columns(
        is_played="matchday IS NOT NULL AND 2 * n_results > n_fixtures",
        median_date=lower_median,
        round_end_date=let("median", lower_median, f"array_max({on_schedule})"),
    )
    return (
        daily_counts.groupBy(*SNAPSHOT_KEY)
        .agg(*aggregates)
        .select("*", *derived_columns)
    )


def build_calendar_from_counts(daily_counts: DataFrame) -> DataFrame:
    """Compute each matchday's progress and snapshot `as_of_date` from `count_daily_matches`.

    A matchday is played once most of its matches have results, and ends on its last on-schedule
    result date. Snapshots run up to the `last_played` matchday, which uses the season's last result
    date and so always holds the current standings. Earlier matchdays use the latest end date so far
    or, if none has ended, the day before the first result. `_loaded_at` is the season's maximum.
    """
    season_window = Window.partitionBy(*SEASON_KEY)
    running_aggregates = over(
        season_window.orderBy("matchday"),
        latest_end="max(if(is_played, round_end_date, NULL))",
    )
    season_aggregates = over(
        season_window,
        last_played="max(if(is_played, matchday, NULL))",
        opened_on="min(first_result)",
        stands_at="max(last_result)",
        _loaded_at="max(loaded)",
    )
    as_of_date = """CASE
        WHEN matchday = last_played THEN stands_at
        WHEN matchday < last_played THEN coalesce(latest_end, date_sub(opened_on, 1))
    END"""
    return (
        _aggregate_matchday_progress(daily_counts)
        .select("*", *running_aggregates, *season_aggregates)
        .where("matchday IS NOT NULL")
        .selectExpr(
            *SNAPSHOT_KEY,
            "n_fixtures",
            "n_results",
            "is_played",
            "median_date",
            "round_end_date",
            f"{as_of_date} AS as_of_date",
            "last_played",
            "_loaded_at",
        )
    )


def build_matchday_calendar(league_matches: DataFrame) -> DataFrame:
    """Build the calendar from league matches. Only the daily counts are repartitioned by season."""
    return build_calendar_from_counts(
        count_daily_matches(league_matches).repartition(*SEASON_KEY)
    )


def assign_results_to_snapshots(league_matches: DataFrame) -> DataFrame:
    """Return each result's first snapshot and its offset in days from its matchday's median date."""
    calendars = (
        build_matchday_calendar(league_matches)
        .groupBy(*SEASON_KEY)
        .agg(
            *named_columns(
                days="sort_array(collect_list(struct(matchday, as_of_date, median_date)))"
            )
        )
        .select(
            *SEASON_KEY,
            *named_columns(
                labels="days.matchday",
                dates="days.as_of_date",
                medians="days.median_date",
            ),
        )
    )
    # Snapshot dates are non-decreasing by matchday, and the last is on or after every result date.
    n_earlier_snapshots = "size(filter(dates, day -> day < kickoff_date))"
    matchday_median = "get(medians, int(array_position(labels, matchday)) - 1)"
    return join_summary(
        filter_decided_matches(league_matches), calendars, SEASON_KEY, "left"
    ).select(
        "match_id",
        *SNAPSHOT_KEY,
        "kickoff_date",
        *named_columns(
            snapshot_matchday=f"if(dates[0] IS NULL, NULL, labels[{n_earlier_snapshots}])",
            days_from_round=f"datediff(kickoff_date, {matchday_median})",
            off_schedule=f"abs(days_from_round) > {ON_SCHEDULE_DAYS}",
        ),
    )
