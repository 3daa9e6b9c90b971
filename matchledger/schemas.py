"""Schemas and keys for the input tables and the marts."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SEASON_KEY = ("competition_code", "season_id")
SNAPSHOT_KEY = (*SEASON_KEY, "matchday")
TEAM_SEASON_KEY = (*SEASON_KEY, "team_id")
# TEAM_SEASON_KEY reordered for sorting, which is fastest with a high-cardinality column first.
TEAM_FIRST_SEASON_KEY = ("team_id", *SEASON_KEY)
AUDIT_COLUMNS = ("_source_file", "_loaded_at")


class SchemaMismatchError(ValueError):
    """Raised when column names or types don't match a table's declared schema."""


class ColumnVerdict(NamedTuple):
    column_name: str
    declared_type: str | None
    found_type: str | None
    verdict: str


@dataclass(frozen=True)
class Table:
    """A table definition: warehouse area, name, key and DDL schema (`name type, name type`).

    A `bucketed` table is partitioned by a hash bucket of the competition for partition pruning.
    """

    area: str
    name: str
    key: tuple[str, ...]
    ddl: str
    bucketed: bool = False

    @classmethod
    def like(cls, df: DataFrame, area: str, name: str) -> "Table":
        """Create a table definition with the schema of `df` and no key."""
        return cls(
            area,
            name,
            (),
            ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes),
        )

    @property
    def columns(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(", "))

    @property
    def holds_json(self) -> bool:
        return not self.columns.keys().isdisjoint({"payload", "body"})

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)

    def compare(self, actual_types: dict[str, str]) -> list[ColumnVerdict]:
        """Classify each declared or actual column as ok, missing, unexpected or wrong_type."""
        declared_types = self.columns

        def classify_column(name: str) -> str:
            if name not in actual_types:
                return "missing"
            if name not in declared_types:
                return "unexpected"
            return "ok" if actual_types[name] == declared_types[name] else "wrong_type"

        return [
            ColumnVerdict(
                name,
                declared_types.get(name),
                actual_types.get(name),
                classify_column(name),
            )
            for name in declared_types | actual_types
        ]

    def require(self, actual_types: dict[str, str]) -> None:
        """Validate columns against the schema, raising SchemaMismatchError with all mismatches."""
        mismatches = [
            f"{column.column_name} ({column.verdict})"
            for column in self.compare(actual_types)
            if column.verdict != "ok"
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"{self.name} is not as declared: {', '.join(mismatches)}"
            )


API_RESPONSES = Table(
    "landing",
    "api_responses",
    ("response_id",),
    "response_id bigint, run_id string, run_started_at timestamp_ntz, file_name string, "
    "http_status int, body string",
)
LATE_RESPONSES = replace(API_RESPONSES, name="late_responses")
RUN_REQUESTS = Table(
    "landing",
    "run_requests",
    ("run_id",),
    "run_id string, started_at timestamp_ntz, season_year int, is_refresh boolean, "
    "competition_args array<string>, endpoint_args array<string>",
)
COMPETITIONS = Table(
    "landing",
    "competitions",
    ("competition_code",),
    "competition_code string, competition_name string",
)

RAW_TEAMS = Table(
    "raw",
    "raw_teams",
    ("team_id",),
    "team_id bigint, competition_code string, payload string, _source_file string, "
    "_loaded_at timestamp_ntz",
    bucketed=True,
)
RAW_MATCHES = Table(
    "raw",
    "raw_matches",
    ("match_id",),
    "match_id bigint, competition_code string, payload string, _source_file string, "
    "_loaded_at timestamp_ntz",
    bucketed=True,
)
RAW_STANDINGS = Table(
    "raw",
    "raw_standings",
    (*TEAM_SEASON_KEY, "matchday", "standing_type"),
    "competition_code string, season_id bigint, team_id bigint, matchday int, "
    "standing_type string, stage string, group_name string, payload string, "
    "_source_file string, _loaded_at timestamp_ntz",
    bucketed=True,
)
LOAD_RUNS = Table(
    "raw",
    "load_runs",
    ("run_id",),
    "run_id string, started_at timestamp_ntz, finished_at timestamp_ntz, status string, "
    "season_year int, is_refresh boolean, endpoints_loaded bigint, rows_received bigint, "
    "rows_changed bigint, rows_deleted bigint, failures string",
)
RESPONSE_LOG = Table(
    "raw",
    "response_log",
    ("run_id", "response_id"),
    "run_id string, response_id bigint, run_started_at timestamp_ntz, file_name string, "
    "verdict string, is_loaded boolean",
)

STG_MATCHES = Table(
    "staging",
    "stg_matches",
    ("match_id",),
    "match_id bigint, competition_code string, season_id bigint, season_start_date date, "
    "season_end_date date, season_current_matchday int, kickoff_utc timestamp_ntz, stage string, "
    "group_name string, matchday int, home_team_id bigint, home_team_name string, "
    "away_team_id bigint, away_team_name string, winner string, duration string, "
    "home_score_ft int, away_score_ft int, home_score_ht int, away_score_ht int, "
    "_source_file string, _loaded_at timestamp_ntz, status string, status_raw string, "
    "kickoff_date date",
    bucketed=True,
)

DIM_COMPETITIONS = Table(
    "marts",
    "dim_competitions",
    ("competition_code",),
    "competition_code string, competition_name string",
)
DIM_TEAMS = Table(
    "marts",
    "dim_teams",
    ("team_id",),
    "team_id bigint, team_name string, short_name string, tla string, area_name string, "
    "founded_year int, venue string, club_colors string, crest_url string, website string",
)
DIM_SEASONS = Table(
    "marts",
    "dim_seasons",
    ("season_id",),
    "season_id bigint, competition_code string, season_label string, season_start_date date, "
    "season_end_date date, current_matchday int",
)
DIM_DATE = Table(
    "marts",
    "dim_date",
    ("date_day",),
    "date_day date, year int, quarter int, month int, month_name string, month_start date, "
    "iso_day_of_week int, day_name string, is_weekend boolean, week_start date",
)
FACT_MATCHES = Table(
    "marts",
    "fact_matches",
    ("match_id",),
    "match_id bigint, competition_code string, season_id bigint, home_team_id bigint, "
    "away_team_id bigint, kickoff_date date, stage string, group_name string, status string, "
    "matchday int, kickoff_utc timestamp_ntz, winner string, duration string, "
    "home_score_ft int, away_score_ft int, home_score_ht int, away_score_ht int, "
    "total_goals_ft int, home_points int, away_points int, has_result boolean, "
    "_loaded_at timestamp_ntz",
    bucketed=True,
)
FACT_TEAM_MATCHES = Table(
    "marts",
    "fact_team_matches",
    ("match_id", "team_id"),
    "match_id bigint, team_id bigint, opponent_team_id bigint, competition_code string, "
    "season_id bigint, kickoff_date date, kickoff_utc timestamp_ntz, matchday int, stage string, "
    "status string, is_home boolean, has_result boolean, goals_for int, goals_against int, "
    "goal_difference int, points int, result string, _loaded_at timestamp_ntz",
    bucketed=True,
)
FACT_STANDINGS = Table(
    "marts",
    "fact_standings",
    (*TEAM_SEASON_KEY, "matchday"),
    "competition_code string, season_id bigint, team_id bigint, matchday int, as_of_date date, "
    "played int, won int, drawn int, lost int, goals_for int, goals_against int, "
    "goal_difference int, points int, position int, _loaded_at timestamp_ntz",
    bucketed=True,
)
MARTS = (
    DIM_COMPETITIONS,
    DIM_TEAMS,
    DIM_SEASONS,
    DIM_DATE,
    FACT_MATCHES,
    FACT_TEAM_MATCHES,
    FACT_STANDINGS,
)
