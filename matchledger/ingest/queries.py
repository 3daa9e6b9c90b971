"""Queries on the contents and effects of fetched responses. Each reads a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from matchledger.ingest.history import TEAM_HISTORY, build_team_versions
from matchledger.ingest.responses import (
    explode_entries,
    filter_by_resource,
    get_response_metadata,
    filter_valid,
    get_valid_documents,
    explode_standings_lines,
)
from matchledger.schemas import (
    API_RESPONSES,
    COMPETITIONS,
    RAW_MATCHES,
    RAW_TEAMS,
    RUN_REQUESTS,
)
from matchledger.sources.scratch import materialize
from matchledger.sources.tables import read_table
from matchledger.sources.warehouse import publish


def validate_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the structural validation result for each landed response."""
    return get_response_metadata(read_table(spark, input_dir, API_RESPONSES)).select(
        "response_id",
        "run_id",
        "competition_code",
        "resource",
        "season_year",
        "verdict",
        "n_elements",
    )


def skipped_standings_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fetched standings rows that can't be loaded because their key is incomplete."""
    documents = get_valid_documents(
        read_table(spark, input_dir, API_RESPONSES), "standings"
    )
    return (
        explode_standings_lines(explode_entries(documents))
        .where("skip_reason IS NOT NULL")
        .selectExpr(
            "response_id",
            "entry_index",
            "line_index",
            "competition_code",
            "season_id",
            "skip_reason AS reason",
        )
    )


def team_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the version history of each team's name, venue, colours and website."""
    raw_teams, responses = (
        read_table(spark, input_dir, table) for table in (RAW_TEAMS, API_RESPONSES)
    )
    return publish(TEAM_HISTORY, build_team_versions(raw_teams, responses))
