"""Preview a load's effect on the standings without writing to the warehouse."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from matchledger.ingest.batch import Batch
from matchledger.ingest.merge import MATCHES
from matchledger.ingest.responses import get_response_metadata
from matchledger.models import standings
from matchledger.models.facts import with_result
from matchledger.models.staging import RESULT_FIELDS, with_match_fields
from matchledger.operators.changes import apply_changes
from matchledger.operators.frames import broadcast_if_small
from matchledger.reports.tables import diff_standings
from matchledger.schemas import RAW_MATCHES, SEASON_KEY, SNAPSHOT_KEY
from matchledger.session import run_in_parallel
from matchledger.sources.scratch import materialize, materialize_all


class LoadPreview(NamedTuple):
    """Parsed matches before and after a load, plus the result of `find_stale_seasons`."""

    before: DataFrame
    after: DataFrame
    outdated: DataFrame


def _parse_matches(raw_df: DataFrame) -> DataFrame:
    return with_result(
        with_match_fields(raw_df, *RESULT_FIELDS).drop("payload", "_source_file")
    )


def preview_load(raw_matches: DataFrame, responses: DataFrame) -> LoadPreview:
    """Dry-run a load of `responses`. Only changed payloads are parsed again."""
    before, metadata = materialize_all(
        _parse_matches(raw_matches), get_response_metadata(responses)
    )
    batch = Batch(responses, metadata, before.select("match_id", *SEASON_KEY))
    totals = standings.compute_current_totals(standings.select_standings_input(before))
    changes, baseline_standings = materialize_all(
        _parse_matches(batch.changes(MATCHES, batch.compare(MATCHES, raw_matches))),
        totals.select(*SNAPSHOT_KEY, "played", "_loaded_at"),
    )
    after = apply_changes(before, [changes], RAW_MATCHES.key)
    return LoadPreview(
        before, after, standings.find_stale_seasons(after, baseline_standings)
    )


def preview_standings(preview: LoadPreview) -> DataFrame:
    """Return the standings diff for the next incremental build, ranking only stale seasons."""
    stale_seasons = broadcast_if_small(preview.outdated)

    def build_standings(matches: DataFrame) -> DataFrame:
        return materialize(
            standings.build_standings_for_seasons(matches, stale_seasons)
        )

    tasks = [
        partial(build_standings, preview.before),
        partial(build_standings, preview.after),
    ]
    return diff_standings(*run_in_parallel(stale_seasons.sparkSession, tasks))
