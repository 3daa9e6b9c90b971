"""Streaming jobs that process all available data in a folder of input tables, then stop."""

from pyspark.sql import DataFrame, SparkSession

from matchledger.schemas import API_RESPONSES, LOAD_RUNS, RAW_MATCHES, Table
from matchledger.sources.scratch import make_scratch_folder
from matchledger.sources.tables import read_table
from matchledger.sources.warehouse import Warehouse
from matchledger.streaming import corrections, health, landing, live
from matchledger.streaming.runner import read_stream


def _read_table_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    # A glob pattern allows the table to be either a single file or a folder.
    return read_stream(spark, f"{folder}/{{{table.name}.parquet}}", table)


def stream_land_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid response's teams, matches and standings lines, ingested exactly once."""
    root = make_scratch_folder(spark)
    landing.land_responses(_read_table_stream(spark, folder, API_RESPONSES), root)
    return landing.read_landed(spark, root)


def stream_match_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of every match; a late response never overwrites a newer one."""
    root = make_scratch_folder(spark)
    raw_matches = read_table(spark, folder, RAW_MATCHES)
    live.run_matches_stream(
        _read_table_stream(spark, folder, API_RESPONSES), root, raw_matches
    )
    matches = Warehouse(spark, root).read(live.LIVE_MATCHES)
    return matches.drop("stage", "home_team_id", "away_team_id", "run_started_at")


def stream_live_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each season's current league table, updated with results and corrections."""
    root = make_scratch_folder(spark)
    raw_matches = read_table(spark, folder, RAW_MATCHES)
    live.run_matches_stream(
        _read_table_stream(spark, folder, API_RESPONSES),
        root,
        raw_matches,
        with_tables=True,
    )
    return Warehouse(spark, root).read(live.LIVE_TABLES)


def stream_result_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return every change the source made to a result it had already declared final."""
    root = make_scratch_folder(spark)
    raw_matches = read_table(spark, folder, RAW_MATCHES)
    corrections.run_corrections_stream(
        _read_table_stream(spark, folder, API_RESPONSES), root, raw_matches
    )
    return Warehouse(spark, root).read(corrections.RESULT_CORRECTIONS)


def stream_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return load run failure rates and changed row counts over sliding 24-hour windows."""
    root = make_scratch_folder(spark)
    health.run_health_stream(_read_table_stream(spark, folder, LOAD_RUNS), root)
    return Warehouse(spark, root).read(health.RUN_HEALTH)
