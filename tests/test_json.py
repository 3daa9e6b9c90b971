"""Test JSON parsing and comparison. Payloads are synthetic, and many are deliberately malformed."""

import json
from datetime import date, datetime
from random import Random

import pyarrow as pa
import pytest

from matchledger.functions.json_fields import Field, unpack, with_document
from tests.support import loader_model as model
from tests.support.samples import match

VOLATILE_FIELDS = ("lastUpdated", "season.currentMatchday")


def read(spark, payloads: list[str], field: Field) -> list:
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    parsed_rows = unpack(df, {"value": field, "other": Field("other", "int")}).collect()
    assert all(
        row.other == 1 for row in parsed_rows
    ), "a bad value must not cost the row other fields"
    return [row.value for row in parsed_rows]


@pytest.mark.parametrize(
    ("sql_type", "readable", "unreadable"),
    [
        (
            "int",
            {2: 2, "2": 2, "-07": -7, -(2**31): -(2**31)},
            [
                " 2",
                "2\n",
                "+2",
                "",
                "2.0",
                2.0,
                1e3,
                2**31,
                True,
                None,
                [2],
                {"a": 2},
                "٢",
            ],
        ),
        ("bigint", {2**63 - 1: 2**63 - 1, str(2**40): 2**40}, [2**63, "1_000"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2026-02-29", "2026", "2026-2-3", "2026-02-03T10:00:00Z", 20260203],
        ),
        (
            "timestamp_ntz",
            {"2026-03-29T02:30:00Z": datetime(2026, 3, 29, 2, 30)},
            ["2026-03-29", "2026-03-29T02:30:00+02:00", "2026-03-29T25:00:00Z", "TBC"],
        ),
    ],
)
def test_only_documented_formats_are_parsed(spark, sql_type, readable, unreadable):
    payloads = [
        json.dumps({"a": {"b": value}, "other": 1})
        for value in [*readable, *unreadable]
    ]
    expected = [*readable.values(), *[None] * len(unreadable)]
    assert read(spark, payloads, Field("a.b", sql_type)) == expected


def test_path_through_non_object_returns_null(spark):
    payloads = [
        json.dumps({"a": value, "other": 1})
        for value in (None, 5, "", [{"b": 1}], {"B": 1})
    ]
    assert read(spark, payloads, Field("a.b", "int")) == [None] * 5


def test_array_field_extraction_preserves_element_positions(spark):
    payload = json.dumps(
        {"a": [{"b": 1}, {}, None, {"b": "4"}, {"b": "x"}], "other": 1}
    )
    assert read(spark, [payload], Field("b", "int").in_list("a")) == [
        [1, None, None, 4, None]
    ]


def test_payload_must_be_a_single_json_object(spark):
    valid = ['{"a": 1}', ' {\n"a": "1"}\n', '{"a": 0, "a": 1}']
    invalid = [
        "",
        "null",
        "1",
        '"text"',
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1}, {"a": 1}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": 1, "b": NaN}',
        '{"a": 1, "b": {"c": tru}}',
        '{"a": 1},null]}',
        '{"a": 1, "b": "line\nbreak"}',
        None,
        '{"a": 1}]}',
        '{"a": 1}], "b": [2',
    ]
    df = spark.createDataFrame(
        [(payload,) for payload in valid + invalid], "payload string"
    )
    parsed_rows = with_document(
        df, {"a": Field("a", "int"), "c": Field("b.c")}
    ).collect()
    assert {
        row.payload: row.document.a for row in parsed_rows if row.document
    } == dict.fromkeys(valid, 1)


def test_parsing_fuzzed_json_matches_python_reference(spark):
    rng = Random(1)
    valid_payload = json.dumps(match(1, score=(2, 0), referees=[{"id": 3}]))

    def mutate(payload: str) -> str:
        start = rng.randrange(len(payload))
        inserted = rng.choice([*'{}[]",:\\ -.e0\n', "", "", "null", "[1]", "{}"])
        return (
            payload[:start] + inserted + payload[start + rng.choice([0, 1, 1, 2, 9]) :]
        )

    payloads = [
        mutate(rng.choice([valid_payload, mutate(valid_payload)]))
        for _ in range(20_000)
    ]
    paths = {"season": "season.id", "day": "matchday", "goals": "score.fullTime.home"}
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    fields = {name: Field(path, "bigint") for name, path in paths.items()}
    for payload, document in with_document(df, fields).collect():
        decoded = model.decode(payload)
        expected = tuple(
            model.extract_integer(decoded, path) for path in paths.values()
        )
        assert document == (None if decoded is None else expected), payload
