"""Builders for small test inputs. All teams, matches and responses are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matchledger import schemas
from matchledger.schemas import Table

INPUT_TABLES = (
    schemas.COMPETITIONS,
    schemas.RAW_TEAMS,
    schemas.RAW_MATCHES,
    schemas.RAW_STANDINGS,
    schemas.LOAD_RUNS,
    schemas.RUN_REQUESTS,
    schemas.API_RESPONSES,
    schemas.LATE_RESPONSES,
)
STORED_AT = datetime(2026, 12, 1, 0, 5)
FIRST_RUN_AT = datetime(2026, 12, 5)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to a folder as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def match(
    match_id,
    home=1,
    away=2,
    score=None,
    day="2026-08-01",
    matchday=1,
    season=7,
    **overrides,
):
    """Build an API match payload with status FINISHED if a score is given, otherwise TIMED."""
    goals = dict(zip(("home", "away"), score or (None, None), strict=True))
    winner = None
    if score:
        winner = (
            "DRAW"
            if score[0] == score[1]
            else f"{max(goals, key=goals.get).upper()}_TEAM"
        )
    return {
        "id": match_id,
        "utcDate": f"{day}T15:00:00Z",
        "status": "FINISHED" if score else "TIMED",
        "stage": "REGULAR_SEASON",
        "matchday": matchday,
        "season": {
            "id": season,
            "startDate": "2026-07-20",
            "endDate": "2027-05-30",
            "currentMatchday": 1,
        },
        "homeTeam": {"id": home, "name": f"Team {home}"},
        "awayTeam": {"id": away, "name": f"Team {away}"},
        "score": {"winner": winner, "duration": "REGULAR", "fullTime": goals},
        "lastUpdated": "2026-11-30T10:00:00Z",
    } | overrides


def stored(payload: dict, code="AA", key="match_id", loaded_at=STORED_AT) -> dict:
    """Build a raw table row for a match or, with `key="team_id"`, for a team."""
    return {
        key: payload["id"],
        "competition_code": code,
        "payload": json.dumps(payload, sort_keys=True),
        "_source_file": f"{code}_{'matches' if key == 'match_id' else 'teams'}.json",
        "_loaded_at": loaded_at,
    }


def response(
    response_id, body, file_name="AA_matches.json", run="r1", hours=0, status=200
) -> dict:
    """Build an API response row. List bodies are wrapped in a JSON object; strings are kept as is."""
    if isinstance(body, list):
        body = {file_name.removesuffix(".json").split("_")[1]: body}
    return {
        "response_id": response_id,
        "run_id": run,
        "run_started_at": FIRST_RUN_AT + timedelta(hours=hours),
        "file_name": file_name,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_run_request(
    run_id: str, codes: list[str] | None, *endpoints: str, hours=0
) -> dict:
    """Build a run request for the current season."""
    return {
        "run_id": run_id,
        "started_at": FIRST_RUN_AT + timedelta(hours=hours),
        "is_refresh": True,
        "competition_args": codes,
        "endpoint_args": list(endpoints),
    }


def make_run_log_entry(
    run_id: str, finished_at: datetime, status="success", **overrides
) -> dict:
    count_columns = (
        "endpoints_loaded",
        "rows_received",
        "rows_changed",
        "rows_deleted",
    )
    timestamps = {
        "started_at": finished_at - timedelta(minutes=1),
        "finished_at": finished_at,
    }
    entry = {"run_id": run_id, "status": status, "is_refresh": True}
    return entry | timestamps | dict.fromkeys(count_columns, 1) | overrides


def make_valid_league_responses() -> list[dict]:
    """Build the three responses for a two-team season that passes every data quality check."""
    teams = [{"id": team_id, "name": f"Team {team_id}"} for team_id in (1, 2)]
    matches = [
        match(1, 1, 2, (2, 0), "2026-08-01"),
        match(2, 2, 1, (1, 1), "2026-08-08", 2),
    ]
    standings_rows = [
        {
            "team": {"id": 1},
            "playedGames": 2,
            "points": 4,
            "goalDifference": 2,
            "goalsFor": 3,
        },
        {
            "team": {"id": 2},
            "playedGames": 2,
            "points": 1,
            "goalDifference": -2,
            "goalsFor": 1,
        },
    ]
    standings = {
        "season": {"id": 7},
        "standings": [{"type": "TOTAL", "table": standings_rows}],
    }
    return [
        response(1, teams, "AA_teams.json"),
        response(2, matches),
        response(3, standings, "AA_standings.json"),
    ]
