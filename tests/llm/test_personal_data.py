"""All addresses, numbers and keys in these tests are synthetic or published examples."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchledger.llm.kernels.recognizers import BASE_KINDS, find_spans, mask_spans
from matchledger.llm.personal_data import MIN_SCORE, detect_pii, mask_pii
from matchledger.llm.queries import personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    to_string_array,
    collect_sorted_tuples,
)

CARD_NUMBER = "4111111111111111"


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    luhn_doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    checksum = sum(digits[::-2]) + sum(luhn_doubled[digit] for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_base_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(text: str) -> list[dict]:
    return find_spans(MIN_SCORE, to_string_array([text]))[0].as_py()


FRAGMENTS = [
    *"a@._+-( é😀01",
    "b.c",
    "x@y.z",
    "1.2",
    ".0255",
    ".256",
    CARD_NUMBER,
    "0000",
    "+49 ",
    "order ",
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    actual = [
        (s["kind"], s["start"], s["end"])
        for s in detect_spans(text)
        if s["kind"] in BASE_KINDS
    ]
    assert actual == reference_base_spans(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("to GB82 WEST 1234 5698 7654 32 NOW", "to <IBAN> NOW"),
        ("to GB82WEST12345698765433", None),
        (f"{CARD_NUMBER} 5555555555554444", "<EMBEDDED_CARD> <EMBEDDED_CARD>"),
        ("4111 1111 1111 1112", None),
        ("+1 (826) 555-0181 192.0.2.204", "<AREA_PHONE> <IP>"),
        ("call 030 1234 5678", "call <LOCAL_PHONE>"),
        ("about 030 1234 5678", None),
        ("routing 123456780", "routing <ROUTING>"),
        ("routing 123456781", None),
        ("hers is 078-05-1120", "hers is <SSN>"),
        ("invoice 078-05-1120", None),
        ("at 2001:db8::1 since 2024:10:30", "at <IPV6> since 2024:10:30"),
        ('token = "0123456789abcdef0123"', 'token = "<SECRET>"'),
        ('commit = "0123456789abcdef0123"', None),
        ("a@192.0.2.1 wrote", "<EMAIL> wrote"),
    ],
)
def test_masking_uses_checksums_and_context(text, masked):
    assert mask_spans(MIN_SCORE, to_string_array([text]))[0].as_py() == masked


def test_context_words_adjust_score():
    scores = [
        detect_spans(f"{word} {CARD_NUMBER}")[0]["score"]
        for word in ("Visa", "this", "order")
    ]
    assert scores == [1.0, 0.8, 0.6]


def test_handles_edge_cases_and_regex_backtracking_inputs(spark):
    long_text = (
        f"{'a' * 1_000_000} {'1' * 500_000}.1.1.1 {'@' * 100_000} 😀 me@example.org"
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), *[(9, "10.0.0.1")] * 2]
    pii_df = detect_pii(documents(spark, rows))
    assert pii_df.count() == len(rows)
    assert collect_sorted_tuples(
        pii_df.selectExpr("doc_id", "inline(spans)").drop("score")
    ) == [
        (None, "email", len(long_text) - 14, len(long_text)),
        (9, "ip", 0, 8),
        (9, "ip", 0, 8),
    ]
    assert detect_pii(documents(spark, [])).collect() == []


def test_masking_only_modifies_rows_with_pii(spark):
    rows = [(1, None, None), (2, "clean", 99), *[(3, "é me@example.org!", 17)] * 2]
    docs_df = documents(spark, rows, "doc_id long, text string, n_chars long")
    masked_df = mask_pii(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(masked_df, "doc_id", "text", "n_chars") == [
        *rows[:2],
        *[(3, "é <EMAIL>!", 10)] * 2,
    ]


def test_sample_document_spans_match_reference_regexes(spark, sample_folder):
    results_by_id = {
        row.doc_id: row for row in personal_data(spark, sample_folder).collect()
    }
    for document in read_sample_rows(sample_folder, "documents"):
        spans, row = (
            reference_base_spans(document["text"]),
            results_by_id[document["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
