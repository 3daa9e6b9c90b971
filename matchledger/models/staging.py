"""Staging models: typed views of the raw tables, with one row per input row and no joins."""

from pyspark.sql import DataFrame

from matchledger.functions.expressions import named_columns
from matchledger.functions.json_fields import Field, unpack
from matchledger.functions.rules import repaired_status
from matchledger.schemas import AUDIT_COLUMNS, RAW_STANDINGS, STG_MATCHES

# The JSON path and type of each column in the source payloads.
TEAM_FIELDS = {
    "team_name": Field("name"),
    "short_name": Field("shortName"),
    "tla": Field("tla"),
    "crest_url": Field("crest"),
    "founded_year": Field("founded", "int"),
    "venue": Field("venue"),
    "club_colors": Field("clubColors"),
    "website": Field("website"),
    "area_name": Field("area.name"),
}
MATCH_FIELDS = {
    "season_id": Field("season.id", "bigint"),
    "season_start_date": Field("season.startDate", "date"),
    "season_end_date": Field("season.endDate", "date"),
    "season_current_matchday": Field("season.currentMatchday", "int"),
    "kickoff_utc": Field("utcDate", "timestamp_ntz"),
    "status_raw": Field("status"),
    "stage": Field("stage"),
    "group_name": Field("group"),
    "matchday": Field("matchday", "int"),
    "home_team_id": Field("homeTeam.id", "bigint"),
    "home_team_name": Field("homeTeam.name"),
    "away_team_id": Field("awayTeam.id", "bigint"),
    "away_team_name": Field("awayTeam.name"),
    "winner": Field("score.winner"),
    "duration": Field("score.duration"),
    "home_score_ft": Field("score.fullTime.home", "int"),
    "away_score_ft": Field("score.fullTime.away", "int"),
    "home_score_ht": Field("score.halfTime.home", "int"),
    "away_score_ht": Field("score.halfTime.away", "int"),
}
STANDING_FIELDS = {
    "position": Field("position", "int"),
    "played_games": Field("playedGames", "int"),
    "won": Field("won", "int"),
    "draw": Field("draw", "int"),
    "lost": Field("lost", "int"),
    "points": Field("points", "int"),
    "goals_for": Field("goalsFor", "int"),
    "goals_against": Field("goalsAgainst", "int"),
    "goal_difference": Field("goalDifference", "int"),
    "recent_form": Field("form"),
    "team_name": Field("team.name"),
}
# The fields needed to determine a match's teams, schedule and result.
RESULT_FIELDS = (
    "season_id",
    "kickoff_utc",
    "status_raw",
    "stage",
    "matchday",
    "home_team_id",
    "away_team_id",
    "winner",
    "home_score_ft",
    "away_score_ft",
)
HALF_TIME_FIELDS = ("home_score_ht", "away_score_ht")
SEASON_FIELDS = (
    "season_id",
    "season_start_date",
    "season_end_date",
    "season_current_matchday",
)


def get_match_fields(*names: str) -> dict[str, Field]:
    return {name: MATCH_FIELDS[name] for name in names}


def with_derived_fields(df: DataFrame) -> DataFrame:
    """Add the repaired `status` and the UTC `kickoff_date`, each if its source column is present."""
    derived_exprs = {
        "status_raw": f"{repaired_status('status_raw')} AS status",
        "kickoff_utc": "date(kickoff_utc) AS kickoff_date",
    }
    return df.selectExpr(
        "*", *(sql for name, sql in derived_exprs.items() if name in df.columns)
    )


def with_match_fields(df: DataFrame, *names: str) -> DataFrame:
    """Add the named MATCH_FIELDS from the payload. Each costs time, so request only those needed."""
    return with_derived_fields(unpack(df, get_match_fields(*names)))


def build_stg_matches(raw_matches: DataFrame, *extra_columns: str) -> DataFrame:
    """Build stg_matches, passing `extra_columns` through. Unplayed matches have null scores, not 0."""
    return with_match_fields(raw_matches, *MATCH_FIELDS).selectExpr(
        *STG_MATCHES.columns, *extra_columns
    )


def build_stg_teams(raw_teams: DataFrame) -> DataFrame:
    """Build stg_teams, with the competition that most recently listed each team."""
    parsed_teams = unpack(raw_teams, TEAM_FIELDS)
    return parsed_teams.select(
        "team_id", "competition_code", *TEAM_FIELDS, *AUDIT_COLUMNS
    )


def build_stg_standings(raw_standings: DataFrame) -> DataFrame:
    """Build stg_standings, keeping home and away standings and flagging the overall ones."""
    return unpack(raw_standings, STANDING_FIELDS).select(
        *RAW_STANDINGS.key,
        *named_columns(is_total_standing="standing_type <=> 'TOTAL'"),
        "stage",
        "group_name",
        *STANDING_FIELDS,
        *AUDIT_COLUMNS,
    )
