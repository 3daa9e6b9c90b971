"""The four dimensions of the star schema."""

from pyspark.sql import DataFrame

from matchledger.functions.expressions import named_columns
from matchledger.schemas import DIM_SEASONS, DIM_TEAMS, SEASON_KEY

# Every match repeats its season's dates. Taking the earliest resolves conflicts deterministically.
_SEASON_DATE_AGGREGATES = {
    "season_start_date": "min(season_start_date)",
    "season_end_date": "min(season_end_date)",
}


def build_competition_dimension(competitions: DataFrame) -> DataFrame:
    """Build dim_competitions, including competitions without matches. Empty names become null."""
    return competitions.select(
        "competition_code",
        *named_columns(competition_name="nullif(competition_name, '')"),
    )


def build_team_dimension(stg_teams: DataFrame) -> DataFrame:
    """Build dim_teams with current values only (SCD Type 1), so a rename applies to all seasons."""
    return stg_teams.select(*DIM_TEAMS.columns)


def build_season_dimension(stg_matches: DataFrame) -> DataFrame:
    """Build dim_seasons: one row per season, labelled like 2025, or 2024/25 if it spans years."""
    start_year = "year(season_start_date)"
    end_year = "year(season_end_date)"
    label = f"concat({start_year}, if({start_year} = {end_year}, '', concat('/', lpad({end_year} % 100, 2, '0'))))"
    return (
        stg_matches.groupBy(*SEASON_KEY)
        .agg(
            *named_columns(
                **_SEASON_DATE_AGGREGATES,
                current_matchday="max(season_current_matchday)",
            )
        )
        .select("*", *named_columns(season_label=label))
        .select(*DIM_SEASONS.columns)
    )


def calendar_attribute_exprs(date_expr: str) -> dict[str, str]:
    """Return SQL expressions for a date's calendar attributes. Weeks start on Monday."""
    return {
        "year": f"year({date_expr})",
        "quarter": f"quarter({date_expr})",
        "month": f"month({date_expr})",
        "month_name": f"date_format({date_expr}, 'MMMM')",
        "month_start": f"trunc({date_expr}, 'MONTH')",
        "iso_day_of_week": f"weekday({date_expr}) + 1",
        "day_name": f"date_format({date_expr}, 'EEEE')",
        "is_weekend": f"weekday({date_expr}) >= 5",
        "week_start": f"trunc({date_expr}, 'WEEK')",
    }


def build_date_dimension(stg_matches: DataFrame) -> DataFrame:
    """Build dim_date: a continuous range covering all seasons and kickoffs, even out of season."""
    seasons = stg_matches.groupBy(*SEASON_KEY).agg(
        *named_columns(
            **_SEASON_DATE_AGGREGATES,
            first_kickoff="min(kickoff_date)",
            last_kickoff="max(kickoff_date)",
        )
    )
    date_range = seasons.agg(
        *named_columns(
            first_day="min(least(season_start_date, first_kickoff))",
            last_day="max(greatest(season_end_date, last_kickoff))",
        )
    )
    return (
        date_range.where("first_day <= last_day")
        .select(*named_columns(date_day="explode(sequence(first_day, last_day))"))
        .select("date_day", *named_columns(**calendar_attribute_exprs("date_day")))
    )
