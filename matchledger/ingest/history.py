"""SCD Type 2 history of the team attributes that the team dimension overwrites."""

from pyspark.sql import DataFrame

from matchledger.functions.expressions import named_columns
from matchledger.functions.json_fields import unpack
from matchledger.ingest.responses import RESPONSE_ORDER, get_deduplicated_entries
from matchledger.models.staging import TEAM_FIELDS
from matchledger.operators.frames import union_all
from matchledger.operators.ordered import with_neighbours, with_running_counts
from matchledger.schemas import Table

TRACKED = ("team_name", "venue", "club_colors", "website")
TEAM_HISTORY = Table(
    "history",
    "team_history",
    ("team_id", "version_no"),
    "team_id bigint, version_no int, team_name string, venue string, club_colors string, "
    "website string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
)


def build_team_versions(raw_teams: DataFrame, responses: DataFrame) -> DataFrame:
    """Build one version for each team's stored state and one for each change in the responses."""
    fields = {name: TEAM_FIELDS[name] for name in TRACKED}
    fetched_teams = get_deduplicated_entries(
        responses, "teams", fields
    ).withColumnRenamed("entity_id", "team_id")
    snapshots = union_all([unpack(raw_teams, fields), fetched_teams]).select(
        "team_id",
        *RESPONSE_ORDER,
        *named_columns(
            state=f"struct({', '.join(TRACKED)})",
            valid_from="coalesce(run_started_at, _loaded_at)",
        ),
    )
    window_args = (["team_id"], RESPONSE_ORDER)
    changes = with_neighbours(snapshots, *window_args, previous=("state", 1)).where(
        "NOT state <=> previous"
    )
    versions = with_neighbours(
        changes.drop("previous"), *window_args, valid_to=("valid_from", -1)
    )
    return with_running_counts(versions, *window_args, number="true").selectExpr(
        "team_id",
        "int(number) AS version_no",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
