"""Entry points that run batch jobs on a folder of input tables, using a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from matchledger.functions.json_fields import Field, unpack
from matchledger.models import staging
from matchledger.models.facts import with_result
from matchledger.operators.changes import ACTION, IS_WRITTEN, with_actions
from matchledger.operators.frames import union_all
from matchledger.plans import (
    previewing,
    replaying,
)
from matchledger.plans.staging import refresh_staging
from matchledger.schemas import (
    API_RESPONSES,
    AUDIT_COLUMNS,
    COMPETITIONS,
    FACT_STANDINGS,
    LATE_RESPONSES,
    LOAD_RUNS,
    RAW_MATCHES,
    RAW_STANDINGS,
    RAW_TEAMS,
    RUN_REQUESTS,
    SEASON_KEY,
    Table,
)
from matchledger.sources.scratch import make_scratch_folder
from matchledger.sources.tables import read_table
from matchledger.sources.warehouse import Warehouse, create_scratch_warehouse

_LAST_UPDATED = {"last_updated": Field("lastUpdated")}
_RAW_TABLES = (RAW_TEAMS, RAW_MATCHES, RAW_STANDINGS)


def ingest_backlog_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the backlog and return change counts per night and competition."""
    warehouse = create_scratch_warehouse(spark, input_dir, RAW_MATCHES)
    replaying.replay_backlog(
        warehouse, read_table(spark, input_dir, API_RESPONSES), matches_only=True
    )
    return warehouse.read(replaying.REPLAYED_NIGHTS)


def _build_load_preview(spark: SparkSession, input_dir: str) -> previewing.LoadPreview:
    raw_matches, responses = (
        read_table(spark, input_dir, table) for table in (RAW_MATCHES, API_RESPONSES)
    )
    return previewing.preview_load(raw_matches, responses)


def changed_seasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return seasons whose standings a load makes stale, even if it only removes a result."""
    return _build_load_preview(spark, input_dir).outdated


def standings_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a load's changes to the standings, flagging restated historical snapshots."""
    return previewing.preview_standings(_build_load_preview(spark, input_dir))
