"""Keep the current state of every match, and each season's league table, up to date."""

from pyspark.sql import DataFrame

from matchledger.ingest.responses import (
    RESPONSE_ORDER,
    NULL_RESPONSE_COLUMNS,
    parse_entries,
)
from matchledger.models.facts import filter_league_matches, with_result
from matchledger.models.staging import (
    RESULT_FIELDS,
    get_match_fields,
    with_derived_fields,
    with_match_fields,
)
from matchledger.models.standings import compute_team_totals, with_positions
from matchledger.operators.changes import (
    filter_newer_rows,
    build_refill_changes,
    build_replace_changes,
)
from matchledger.operators.frames import (
    broadcast_if_small,
    get_latest_per_key,
    union_all,
)
from matchledger.operators.hot_keys import join_summary
from matchledger.schemas import SEASON_KEY, TEAM_SEASON_KEY, Table
from matchledger.sources.scratch import materialize
from matchledger.sources.warehouse import Warehouse
from matchledger.streaming.runner import merge_batches

LIVE_MATCHES = Table(
    "live",
    "live_matches",
    ("match_id",),
    "match_id bigint, competition_code string, season_id bigint, response_id bigint, "
    "kickoff_utc timestamp_ntz, matchday int, status string, winner string, home_score_ft int, "
    "away_score_ft int, stage string, home_team_id bigint, away_team_id bigint, "
    "run_started_at timestamp_ntz",
    bucketed=True,
)
LIVE_TABLES = Table(
    "live",
    "live_tables",
    TEAM_SEASON_KEY,
    "competition_code string, season_id bigint, team_id bigint, played int, won int, drawn int, "
    "lost int, goals_for int, goals_against int, points int, position int",
    bucketed=True,
)


def _build_live_tables(matches: DataFrame) -> DataFrame:
    totals = compute_team_totals(filter_league_matches(with_result(matches)))
    return with_positions(totals).select(*LIVE_TABLES.columns)


def merge_matches(warehouse: Warehouse, responses: DataFrame) -> None:
    """Stage upserts for matches newer than their stored state, and refresh their league tables.

    Only buckets containing the incoming matches are read. League tables are always recomputed from
    current match state, so a correction is never double-counted.
    """
    incoming = parse_entries(responses, "matches", get_match_fields(*RESULT_FIELDS))
    order_by = [*RESPONSE_ORDER, "entry_index"]
    latest = materialize(
        get_latest_per_key(
            incoming.withColumnRenamed("entity_id", "match_id"),
            LIVE_MATCHES.key,
            order_by,
        )
    )
    buckets = warehouse.buckets_holding(LIVE_MATCHES, latest, "match_id")
    existing = warehouse.read(LIVE_MATCHES, buckets)
    updates = with_derived_fields(
        filter_newer_rows(latest, existing, LIVE_MATCHES.key, RESPONSE_ORDER)
    )
    changes = warehouse.patch(
        LIVE_MATCHES, build_replace_changes(updates.select(*LIVE_MATCHES.columns))
    )
    if warehouse.has(LIVE_TABLES):
        replaced = existing.join(changes, "match_id", "semi")
        affected_seasons = broadcast_if_small(
            union_all([changes, replaced]).select(*SEASON_KEY).distinct()
        )
        matches = join_summary(
            warehouse.read(LIVE_MATCHES, buckets), affected_seasons, SEASON_KEY, "semi"
        )
        warehouse.patch(
            LIVE_TABLES,
            build_refill_changes(affected_seasons, _build_live_tables(matches)),
            SEASON_KEY,
        )


def run_matches_stream(
    responses: DataFrame,
    root: str,
    raw_matches: DataFrame,
    trigger_interval: str | None = None,
    with_tables: bool = False,
) -> None:
    """Maintain LIVE_MATCHES and optionally LIVE_TABLES, bootstrapping from `raw_matches`."""
    warehouse = Warehouse(responses.sparkSession, root)
    if not warehouse.has(LIVE_MATCHES):
        initial_matches = with_match_fields(raw_matches, *RESULT_FIELDS).selectExpr(
            "*", *NULL_RESPONSE_COLUMNS
        )
        warehouse.write(LIVE_MATCHES, initial_matches.select(*LIVE_MATCHES.columns))
        warehouse.commit()
    if with_tables and not warehouse.has(LIVE_TABLES):
        warehouse.write(LIVE_TABLES, _build_live_tables(warehouse.read(LIVE_MATCHES)))
        warehouse.commit()
    merge_batches(responses, root, LIVE_MATCHES.name, merge_matches, trigger_interval)
