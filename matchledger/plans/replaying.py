"""Replay a backlog of API responses in nightly batches."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns
from matchledger.ingest.batch import Batch
from matchledger.ingest.failures import IS_REJECTED
from matchledger.ingest.guard import held_matches
from matchledger.ingest.late import LISTINGS, later_knowledge
from matchledger.ingest.merge import MATCHES
from matchledger.ingest.responses import filter_valid
from matchledger.operators.changes import ACTION, apply_changes
from matchledger.operators.frames import union_all
from matchledger.plans.loading import (
    headers_and_held,
    stage_runs,
    stage_table,
    unjudged,
)
from matchledger.schemas import RAW_MATCHES, Table
from matchledger.sources.scratch import materialize
from matchledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPLAYED_NIGHTS = Table(
    "raw",
    "replayed_nights",
    ("night", "competition_code"),
    "night date, competition_code string, n_inserted bigint, n_updated bigint, n_deleted bigint, "
    "n_matches bigint",
)


def _summarize_nightly_load(
    batch: Batch, changes: DataFrame, current_matches: DataFrame
) -> DataFrame:
    """Count the changes and post-load matches for each competition loaded in a nightly batch."""
    match_responses = filter_valid(batch.loaded, "matches")
    dfs = [
        match_responses.selectExpr("competition_code", "date(run_started_at) AS night"),
        changes.select("competition_code", "action"),
        current_matches.select("competition_code", "match_id"),
    ]
    actions = ("inserted", "updated", "deleted")
    count_exprs = {
        f"n_{action}": f"count_if(action = '{action}')" for action in actions
    }
    return (
        union_all(dfs)
        .groupBy("competition_code")
        .agg(
            *named_columns(
                night="max(night)", **count_exprs, n_matches="count(match_id)"
            )
        )
        .where("night IS NOT NULL")
    )


def replay_backlog(
    warehouse: Warehouse, responses: DataFrame, matches_only: bool = False
) -> bool:
    """Apply nightly batches incrementally in date order. Return False if any run failed.

    Each batch is committed with its date checkpointed in `warehouse.marks` and its counts in
    REPLAYED_NIGHTS. An interrupted job resumes from the first uncommitted night.
    Use `matches_only` when raw_matches is the warehouse's only raw table.
    """
    pending = unjudged(
        warehouse, responses, run="concat(run_id, '@', date(run_started_at))"
    )
    responses = pending.withColumn("is_refresh", F.lit(True))
    metadata, current_matches = headers_and_held(warehouse, responses)
    later_listings = later_knowledge([warehouse.read(LISTINGS)], metadata)
    run_date_col = F.to_date("run_started_at")
    all_succeeded = True
    for (run_date,) in sorted(metadata.select(run_date_col).distinct().collect()):
        batch = Batch(
            responses.where(run_date_col == run_date),
            metadata.where(run_date_col == run_date),
            current_matches,
            later_listings,
        )
        if matches_only:
            changes = stage_table(warehouse, batch, MATCHES)
        else:
            changes = stage_runs(warehouse, batch).changes[MATCHES.name]
        current_matches = materialize(
            apply_changes(
                current_matches, [held_matches(changes, ACTION)], RAW_MATCHES.key
            )
        )
        warehouse.append(
            REPLAYED_NIGHTS, _summarize_nightly_load(batch, changes, current_matches)
        )
        warehouse.marks.setdefault(REPLAYED_NIGHTS.name, []).append(
            run_date.isoformat()
        )
        warehouse.commit()
        log.info("committed the night of %s", run_date)
        all_succeeded = all_succeeded and batch.judged.where(IS_REJECTED).isEmpty()
    return all_succeeded
