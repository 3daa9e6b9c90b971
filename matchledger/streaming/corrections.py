"""Detect corrections to results that the source previously reported as final."""

from pyspark.sql import DataFrame

from matchledger.functions.expressions import named_columns
from matchledger.functions.rules import is_result
from matchledger.ingest.responses import (
    RESPONSE_ORDER,
    NULL_RESPONSE_COLUMNS,
    get_deduplicated_entries,
)
from matchledger.models.staging import (
    get_match_fields,
    with_derived_fields,
    with_match_fields,
)
from matchledger.operators.changes import build_refill_changes
from matchledger.operators.frames import broadcast_if_small, union_all
from matchledger.operators.hot_keys import join_summary
from matchledger.operators.ordered import with_neighbours
from matchledger.schemas import Table
from matchledger.sources.scratch import materialize
from matchledger.sources.warehouse import Warehouse
from matchledger.streaming.runner import merge_batches

# All observations of a match are stored under the competition it was first observed in.
RESULT_OBSERVATIONS = Table(
    "live",
    "result_sightings",
    ("match_id", "response_id"),
    "match_id bigint, response_id bigint, run_started_at timestamp_ntz, status string, "
    "winner string, home_score_ft int, away_score_ft int, competition_code string",
    bucketed=True,
)
RESULT_CORRECTIONS = Table(
    "live",
    "result_corrections",
    ("match_id", "response_id"),
    "match_id bigint, response_id bigint, run_started_at timestamp_ntz, old_status string, "
    "new_status string, old_winner string, new_winner string, old_home_score int, "
    "new_home_score int, old_away_score int, new_away_score int",
)

_FIELDS = ("status_raw", "winner", "home_score_ft", "away_score_ft")
_RESULT_STATE_EXPR = (
    "struct(status, winner, home_score_ft AS home_score, away_score_ft AS away_score)"
)


def find_corrections(observations: DataFrame) -> DataFrame:
    """Return observations that differ from an immediately preceding final result of the match."""
    states = observations.select(
        "match_id", *RESPONSE_ORDER, *named_columns(new=_RESULT_STATE_EXPR)
    )
    output_exprs = {
        f"{version}_{name}": f"{version}.{name}"
        for name in ("status", "winner", "home_score", "away_score")
        for version in ("old", "new")
    }
    return (
        with_neighbours(states, ["match_id"], RESPONSE_ORDER, old=("new", 1))
        .where(f"{is_result('old.status')} AND old != new")
        .select("match_id", *RESPONSE_ORDER, *named_columns(**output_exprs))
    )


def merge_corrections(warehouse: Warehouse, responses: DataFrame) -> None:
    """Append a batch's observations and recompute corrections for the affected matches.

    All observations are retained because a late-arriving response can fall between two earlier
    ones and add or undo a correction. A redelivered response sorts next to its duplicate, so it
    has no effect. Existing observations are read once, only from the affected buckets.
    """
    match_entries = with_derived_fields(
        get_deduplicated_entries(responses, "matches", get_match_fields(*_FIELDS))
    )
    incoming_df = materialize(
        match_entries.withColumnRenamed("entity_id", "match_id").select(
            *RESULT_OBSERVATIONS.columns
        )
    )
    buckets = warehouse.buckets_holding(RESULT_OBSERVATIONS, incoming_df, "match_id")
    existing_df = materialize(
        warehouse.read(RESULT_OBSERVATIONS, buckets).join(
            incoming_df, "match_id", "semi"
        )
    )
    observations = union_all(
        [existing_df.selectExpr("*", "competition_code AS filed_under"), incoming_df]
    )
    match_summary = materialize(
        observations.groupBy("match_id").agg(
            *named_columns(
                competition_code="coalesce(min(filed_under), min(competition_code))",
                n_states=f"count(DISTINCT {_RESULT_STATE_EXPR})",
            )
        )
    )
    new_observations = incoming_df.drop("competition_code").join(
        match_summary, "match_id"
    )
    warehouse.append(
        RESULT_OBSERVATIONS, new_observations.select(*RESULT_OBSERVATIONS.columns)
    )
    # Most matches have only one distinct state, so filter them out to avoid sorting them.
    changed_match_ids = broadcast_if_small(
        match_summary.where("n_states > 1").select("match_id")
    )
    corrections = find_corrections(
        join_summary(observations, changed_match_ids, ["match_id"], "semi")
    )
    warehouse.patch(
        RESULT_CORRECTIONS,
        build_refill_changes(changed_match_ids, corrections),
        ["match_id"],
    )


def run_corrections_stream(
    responses: DataFrame,
    root: str,
    raw_matches: DataFrame,
    trigger_interval: str | None = None,
) -> None:
    """Maintain RESULT_CORRECTIONS, seeding each match's first observation from `raw_matches`."""
    warehouse = Warehouse(responses.sparkSession, root)
    if not warehouse.has(RESULT_OBSERVATIONS):
        initial_observations = with_match_fields(raw_matches, *_FIELDS).selectExpr(
            "*", *NULL_RESPONSE_COLUMNS
        )
        warehouse.write(
            RESULT_OBSERVATIONS,
            initial_observations.select(*RESULT_OBSERVATIONS.columns),
        )
        warehouse.commit()
    merge_batches(
        responses, root, RESULT_CORRECTIONS.name, merge_corrections, trigger_interval
    )
