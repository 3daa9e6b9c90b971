"""Materialize stg_matches so that payloads are parsed only when they change, not every night."""

from pyspark.sql import DataFrame

from matchledger.models.staging import (
    build_stg_matches,
    build_stg_standings,
    build_stg_teams,
)
from matchledger.operators.changes import ACTION
from matchledger.schemas import (
    MARTS,
    RAW_MATCHES,
    RAW_STANDINGS,
    RAW_TEAMS,
    STG_MATCHES,
)
from matchledger.sources.scratch import scratch_table
from matchledger.sources.warehouse import Warehouse

# Checkpoint key for the raw_matches folders already applied to stg_matches.
_STAGED_FOLDERS_KEY = "staged_match_folders"


def is_staging_current(warehouse: Warehouse) -> bool:
    """Return whether the stored stg_matches table reflects every load."""
    return warehouse.marks.get(_STAGED_FOLDERS_KEY) == warehouse.folders(RAW_MATCHES)


def refresh_staging(warehouse: Warehouse, incremental: bool = True) -> DataFrame:
    """Refresh stg_matches, applying pending change sets incrementally where possible."""
    pending_changes = warehouse.changes_since(
        RAW_MATCHES, warehouse.marks.get(_STAGED_FOLDERS_KEY)
    )
    if incremental and pending_changes is not None:
        for changes in pending_changes:
            warehouse.patch(STG_MATCHES, build_stg_matches(changes, ACTION))
    else:
        warehouse.write(STG_MATCHES, build_stg_matches(warehouse.read(RAW_MATCHES)))
    warehouse.marks[_STAGED_FOLDERS_KEY] = warehouse.folders(RAW_MATCHES)
    return warehouse.read(STG_MATCHES)


def build_staging_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return typed staging views of the three raw tables, keyed by name."""
    if is_staging_current(warehouse):
        matches = warehouse.read(STG_MATCHES)
    else:
        matches = build_stg_matches(warehouse.read(RAW_MATCHES))
    return {
        "stg_matches": matches,
        "stg_teams": build_stg_teams(warehouse.read(RAW_TEAMS)),
        "stg_standings": build_stg_standings(warehouse.read(RAW_STANDINGS)),
    }


def read_stored_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return staging views and marts by name, materializing stg_standings to parse it only once."""
    models = build_staging_views(warehouse) | {
        mart.name: warehouse.read(mart) for mart in MARTS
    }
    return models | {"stg_standings": scratch_table(models["stg_standings"])}


def register_views(warehouse: Warehouse) -> None:
    """Register every stored table and staging view as a Spark SQL temporary view."""
    stored_tables = {table.name: warehouse.read(table) for table in warehouse.tables()}
    for name, df in (stored_tables | build_staging_views(warehouse)).items():
        df.createOrReplaceTempView(name)
