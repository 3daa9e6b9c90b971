"""Monitor the load run log: failure rates and changed row counts over sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns
from matchledger.operators.changes import build_replace_changes
from matchledger.reports.operations import IS_SUCCESS
from matchledger.schemas import Table
from matchledger.sources.warehouse import Warehouse
from matchledger.streaming.runner import merge_batches

WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"

RUN_HEALTH = Table(
    "live",
    "run_health",
    ("period_start",),
    "period_start timestamp_ntz, period_end timestamp_ntz, n_runs bigint, n_failed bigint, "
    "failure_rate double, rows_changed bigint, rows_deleted bigint, alert boolean",
)


def aggregate_health_by_window(runs: DataFrame) -> DataFrame:
    """Aggregate run metrics per sliding window, flagging windows with no successful run."""
    return (
        runs.groupBy(F.window("finished_at", WINDOW_DURATION, SLIDE_DURATION))
        .agg(
            *named_columns(
                n_runs="count(*)",
                n_failed=f"count_if(NOT {IS_SUCCESS})",
                rows_changed=f"sum(if({IS_SUCCESS}, rows_changed, 0))",
                rows_deleted=f"sum(if({IS_SUCCESS}, rows_deleted, 0))",
            )
        )
        .selectExpr(
            "window.start AS period_start",
            "window.end AS period_end",
            "n_runs",
            "n_failed",
            "n_failed / n_runs AS failure_rate",
            "rows_changed",
            "rows_deleted",
            "n_failed = n_runs AS alert",
        )
    )


def _upsert_health_windows(warehouse: Warehouse, updated: DataFrame) -> None:
    warehouse.patch(RUN_HEALTH, build_replace_changes(updated))


def run_health_stream(
    runs: DataFrame, root: str, trigger_interval: str | None = None
) -> None:
    """Maintain RUN_HEALTH. Streaming state grows by four rows a day, regardless of log size."""
    merge_batches(
        aggregate_health_by_window(runs),
        root,
        RUN_HEALTH.name,
        _upsert_health_windows,
        trigger_interval,
    )
