"""Append the teams, matches and standings lines of incoming responses to a landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.functions.file_names import FILE_RESOURCE
from matchledger.ingest.responses import (
    IS_VALID,
    validate_responses,
    explode_entries,
    explode_standings_lines,
)
from matchledger.schemas import Table
from matchledger.sources.warehouse import Warehouse
from matchledger.streaming.runner import merge_batches

LANDED_ELEMENTS = Table(
    "landing",
    "landed_elements",
    ("response_id", "entry_index", "line_index"),
    "response_id bigint, entry_index int, line_index int, competition_code string, "
    "resource string, entity_id bigint, run_started_at timestamp_ntz, payload string",
)
LANDED_RESPONSES = Table(
    "landing", "landed_responses", ("response_id",), "response_id bigint"
)


def land_batch(warehouse: Warehouse, responses: DataFrame) -> None:
    """Stage the elements of valid responses that have not already been ingested.

    Response bodies are shuffled once, after dropping non-200 responses and unknown resources. Only
    ingested ids within the batch's id range are read, a small set as long as ids increase over time.
    """
    candidates = responses.where(f"http_status = 200 AND {FILE_RESOURCE} IS NOT NULL")
    min_id, max_id = candidates.selectExpr(
        "min(response_id)", "max(response_id)"
    ).first()
    landed_ids = warehouse.read(LANDED_RESPONSES).where(
        F.col("response_id").between(min_id, max_id)
    )
    new_responses = candidates.dropDuplicates(["response_id"]).join(
        landed_ids, "response_id", "anti"
    )
    valid_responses = validate_responses(new_responses).where(IS_VALID)
    elements = explode_standings_lines(explode_entries(valid_responses)).where(
        "skip_reason IS NULL"
    )
    appended = warehouse.append(
        LANDED_ELEMENTS, elements.select(*LANDED_ELEMENTS.columns)
    )
    warehouse.append(LANDED_RESPONSES, appended.select("response_id").distinct())


def land_responses(
    responses: DataFrame, root: str, trigger_interval: str | None = None
) -> None:
    """Ingest each valid response exactly once, even if it is redelivered or arrives late."""
    merge_batches(responses, root, LANDED_ELEMENTS.name, land_batch, trigger_interval)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Read the landing table as of the last committed batch."""
    return Warehouse(spark, root).read(LANDED_ELEMENTS)
