"""Pure-Python reference implementation of the loader, used to compute expected results."""

import json
import re
from dataclasses import dataclass

from tests.support.samples import read_rows

KEYS = {
    "teams": ("team_id",),
    "matches": ("match_id",),
    "standings": (
        "competition_code",
        "season_id",
        "team_id",
        "matchday",
        "standing_type",
    ),
}
State = dict[tuple, dict]


def decode(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def field(value: object, path: str) -> object:
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def extract_integer(value: object, path: str, bits: int = 64) -> int | None:
    raw_value = field(value, path)
    if type(raw_value) not in (int, str) or not re.fullmatch(
        "-?[0-9]+", str(raw_value)
    ):
        return None
    return (
        int(raw_value)
        if -(2 ** (bits - 1)) <= int(raw_value) < 2 ** (bits - 1)
        else None
    )


@dataclass
class Response:
    response_id: int
    run_id: str
    run_started_at: object
    file_name: str
    http_status: int
    body: str | None

    def __post_init__(self):
        name_match = re.fullmatch(
            r"([A-Z0-9]+)_(teams|matches|standings)(_\d{4})?\.json", self.file_name
        )
        self.code, self.resource = (
            name_match.groups()[:2] if name_match else (None, None)
        )
        self.document = decode(self.body)
        self.elements = field(self.document, self.resource or "")
        self.is_skipped = not name_match or self.http_status == 404
        has_list = self.http_status == 200 and isinstance(self.elements, list)
        self.is_valid = has_list and self._is_whole()

    def _is_whole(self) -> bool:
        if self.resource == "standings":
            return bool(extract_integer(self.document, "season.id"))
        count = extract_integer(
            self.document, "count" if self.resource == "teams" else "resultSet.count"
        )
        ids = [extract_integer(element, "id") for element in self.elements]
        return bool(ids) and count in (None, len(ids)) and None not in ids

    def rows(self) -> list[dict]:
        """Extract the raw table rows from a valid response."""
        common_fields = {"competition_code": self.code, "_source_file": self.file_name}
        common_fields["_loaded_at"] = self.run_started_at
        if self.resource != "standings":
            (key,) = KEYS[self.resource]
            return [
                common_fields
                | {key: extract_integer(element, "id"), "payload": json.dumps(element)}
                for element in self.elements
            ]
        common_fields["season_id"] = extract_integer(self.document, "season.id")
        common_fields["matchday"] = (
            extract_integer(self.document, "season.currentMatchday") or 0
        )
        return [
            common_fields
            | {"standing_type": entry["type"], "stage": entry.get("stage")}
            | {"group_name": entry.get("group"), "payload": json.dumps(row)}
            | {"team_id": extract_integer(row, "team.id")}
            for entry in self.elements
            if field(entry, "type") is not None and isinstance(entry.get("table"), list)
            for row in entry["table"]
            if extract_integer(row, "team.id") is not None
        ]

    def seasons(self) -> set[tuple]:
        return {(self.code, extract_integer(e, "season.id")) for e in self.elements} - {
            (self.code, None)
        }

    def keys(self) -> set[tuple]:
        return {(extract_integer(element, "id"),) for element in self.elements}


def read_responses(folder: str, table: str = "api_responses") -> list[Response]:
    """Read responses, deduplicated by ID and sorted by run start time, then ID."""
    rows_by_id = {row["response_id"]: row for row in read_rows(folder, table)}
    responses = [Response(**row) for row in rows_by_id.values()]
    return sorted(responses, key=lambda r: (r.run_started_at, r.response_id))


def index_by_key(rows: list[dict], resource: str) -> State:
    return {tuple(row[column] for column in KEYS[resource]): row for row in rows}


def read_state(folder: str, resource: str) -> State:
    return index_by_key(read_rows(folder, f"raw_{resource}"), resource)


def filter_valid_responses(responses: list[Response], resource: str) -> list[Response]:
    return [r for r in responses if r.is_valid and r.resource == resource]


def get_latest_rows(responses: list[Response], resource: str) -> State:
    return index_by_key(
        [row for r in filter_valid_responses(responses, resource) for row in r.rows()],
        resource,
    )


def get_match_seasons(matches: State) -> dict[tuple, tuple]:
    return {
        key: (
            row["competition_code"],
            extract_integer(decode(row["payload"]), "season.id"),
        )
        for key, row in matches.items()
    }


def get_stale_keys(response: Response, match_seasons: dict[tuple, tuple]) -> set[tuple]:
    seasons = response.seasons()
    return {
        key for key, season in match_seasons.items() if season in seasons
    } - response.keys()


def get_failed_responses(responses: list[Response], matches: State) -> list[Response]:
    match_seasons = get_match_seasons(matches)
    rejected = [
        r
        for r in filter_valid_responses(responses, "matches")
        if len(get_stale_keys(r, match_seasons)) > 5
    ]
    return rejected + [r for r in responses if not r.is_valid and not r.is_skipped]


def get_successful_responses(
    responses: list[Response], matches: State
) -> list[Response]:
    failed_run_ids = {r.run_id for r in get_failed_responses(responses, matches)}
    return [r for r in responses if r.run_id not in failed_run_ids]


def content(row: dict, resource: str) -> dict[str, str]:
    """Return the fields of a raw row that are compared for change detection."""
    payload = decode(row["payload"]) or {}
    if resource != "standings":
        payload.pop("lastUpdated", None)
    if resource == "matches" and isinstance(payload.get("season"), dict):
        payload["season"].pop("currentMatchday", None)
    columns = (
        ("stage", "group_name") if resource == "standings" else ("competition_code",)
    )
    serialized_fields = {
        name: json.dumps(value, sort_keys=True) for name, value in payload.items()
    }
    return serialized_fields | {column: row[column] for column in columns}


def get_changed_rows(state: State, responses: list[Response], resource: str) -> State:
    return {
        key: row | {"action": "updated" if key in state else "inserted"}
        for key, row in get_latest_rows(responses, resource).items()
        if key not in state or content(row, resource) != content(state[key], resource)
    }


def merge(state: State, responses: list[Response], resource: str) -> State:
    """Return the table after merging `responses`, with each row tagged by its merge action."""
    merged = {key: row | {"action": "kept"} for key, row in state.items()}
    merged |= get_changed_rows(state, responses, resource)
    if resource == "matches":
        keys_by_season = {
            season: r.keys()
            for r in filter_valid_responses(responses, resource)
            for season in r.seasons()
        }
        for key, season in get_match_seasons(merged).items():
            if season in keys_by_season and key not in keys_by_season[season]:
                del merged[key]
    return merged


def build_expected_table(folder: str, resource: str) -> list[dict]:
    responses = get_successful_responses(
        read_responses(folder), read_state(folder, "matches")
    )
    return list(merge(read_state(folder, resource), responses, resource).values())


def build_expected_load_states(
    folder: str,
) -> tuple[dict[str, State], dict[str, State]]:
    """Return each resource's expected state after the initial and late-arriving batches."""
    initial_responses = read_responses(folder)
    loaded_responses = [
        r
        for r in get_successful_responses(
            initial_responses, read_state(folder, "matches")
        )
        if r.is_valid
    ]
    before = {
        resource: merge(read_state(folder, resource), loaded_responses, resource)
        for resource in KEYS
    }
    match_seasons = get_match_seasons(before["matches"])
    watermarks = {
        season: r.run_started_at
        for r in filter_valid_responses(loaded_responses, "matches")
        for season in r.seasons()
    }
    watermarks |= {
        (r.resource, key): r.run_started_at
        for r in loaded_responses
        for key in index_by_key(r.rows(), r.resource)
    }

    def meets_watermarks(r: Response, key: tuple, season: tuple | None) -> bool:
        loaded_at = before[r.resource].get(key, {}).get("_loaded_at")
        timestamps = filter(
            None, [loaded_at, watermarks.get((r.resource, key)), watermarks.get(season)]
        )
        return all(timestamp <= r.run_started_at for timestamp in timestamps)

    def exceeds_delete_limit(r: Response) -> bool:
        return (
            r.resource == "matches"
            and sum(
                meets_watermarks(r, k, match_seasons[k])
                for k in get_stale_keys(r, match_seasons)
            )
            > 5
        )

    late_responses = read_responses(folder, "late_responses")
    failed_responses = [
        r
        for r in late_responses
        if (exceeds_delete_limit(r) if r.is_valid else not r.is_skipped)
    ]
    excluded_run_ids = {r.run_id for r in initial_responses + failed_responses}
    late_responses = [r for r in late_responses if r.run_id not in excluded_run_ids]
    after = {}
    for resource, state in before.items():
        after[resource] = {key: row | {"action": "kept"} for key, row in state.items()}
        latest_rows = {}
        for r in filter_valid_responses(late_responses, resource):
            for row in r.rows():
                (key,) = index_by_key([row], resource)
                season = (
                    get_match_seasons({key: row})[key]
                    if resource == "matches"
                    else None
                )
                if meets_watermarks(r, key, season):
                    latest_rows[key] = row
        for key, row in latest_rows.items():
            if key not in state or content(row, resource) != content(
                state[key], resource
            ):
                after[resource][key] = row | {
                    "action": "updated" if key in state else "inserted"
                }
    latest_snapshots = {
        season: (r, r.keys())
        for r in filter_valid_responses(late_responses, "matches")
        for season in r.seasons()
    }
    for key, season in get_match_seasons(after["matches"]).items():
        latest_response, snapshot_keys = latest_snapshots.get(season, (None, {key}))
        if key not in snapshot_keys and meets_watermarks(latest_response, key, season):
            del after["matches"][key]
    return before, after
