from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchledger.llm.kernels import bpe
from matchledger.llm.queries import token_counts
from matchledger.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens_by_field,
    count_tokens_by_section,
    split_lines,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    load_reference_tokenizer,
    generate_text,
    read_sample_rows,
    to_string_array,
    collect_sorted_tuples,
    vocabulary_path,
)

FRAGMENTS = [*"  a1.é😀日\n\t  \u0085", "'s", "the", "<|endoftext|>"]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5
)


@pytest.fixture(scope="module")
def encoder():
    return bpe.Vocabulary(Path(vocabulary_path()).read_text()).encoder


@settings(deadline=None, max_examples=300)
@given(TRICKY_TEXTS)
def test_word_cache_preserves_token_ids_and_spans(encoder, texts):
    assert isinstance(encoder, bpe.ByteLevelEncoder)
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False) for text in texts
    ]
    assert [row.tolist() for row in encoder.ids(to_string_array(texts))] == [
        encoding.ids for encoding in expected
    ]
    spans = [
        list(map(tuple, row.tolist())) for row in encoder.spans(to_string_array(texts))
    ]
    assert spans == [encoding.offsets for encoding in expected]


def test_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_WORD_BYTES", 100)
    for text in (generate_text(seed, 900) for seed in range(3)):
        assert (
            encoder.ids(to_string_array([text])).values.tolist()
            == encoder.tokenizer.encode(text).ids
        )


def brute_force_token_counts(doc_id, sections, rule: str, tokenizer) -> list[tuple]:
    sections = [section or "" for section in sections or [""]]
    section_by_char = [i for i, section in enumerate(sections) for _ in section]
    spans = tokenizer.encode("".join(sections), add_special_tokens=False).offsets
    counts, crossing_counts = Counter(), Counter()
    for start, end in spans:
        section_ids = section_by_char[start:end]
        section_by_rule = {
            "first": section_ids[0],
            "last": section_ids[-1],
            "majority": max(section_ids, key=section_ids.count),
        }
        counts[section_by_rule[rule]] += 1
        crossing_counts[section_by_rule[rule]] += section_ids[0] != section_ids[-1]
    bounds = pairwise(accumulate(map(len, sections), initial=0))
    return [
        (doc_id, n, *span, counts[n], crossing_counts[n], len(spans))
        for n, span in enumerate(bounds)
    ]


@pytest.mark.parametrize(
    ("rule", "vocabulary"),
    [
        *((rule, "byte_bpe_50k.json") for rule in ATTRIBUTION_RULES),
        ("majority", "word_bpe_49k.json"),
    ],
)
def test_assigns_tokens_to_sections_by_attribution_rule(spark, rule, vocabulary):
    rows = [
        (1, ["He said he", "llo wo", "r", "", "ld"]),
        *[(2, ["th", "at"])] * 2,
        (3, EDGE_CASE_TEXTS),
        (4, []),
        (5, None),
        (None, ["caf", "é 😀", "😀"]),
    ]
    docs_df = documents(spark, rows, "doc_id long, pieces array<string>")
    counts_df = count_tokens_by_section(
        docs_df, F.col("pieces"), rule, vocabulary_path(vocabulary)
    )
    tokenizer = load_reference_tokenizer(vocabulary)
    expected = [
        section_row
        for row in rows
        for section_row in brute_force_token_counts(*row, rule, tokenizer)
    ]
    assert collect_sorted_tuples(counts_df) == in_order(expected)
    assert any(section_row[5] for section_row in expected)


def test_line_sections_cover_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a\n\nb\n", "word " * 500_000]
    counts_df = count_tokens_by_section(
        documents(spark, enumerate(texts)), split_lines()
    )
    totals_df = counts_df.groupBy("doc_id").agg(
        F.max("end"), F.sum("n_tokens"), F.count("*")
    )
    tokenizer = load_reference_tokenizer()
    assert in_order(map(tuple, totals_df.collect())) == [
        (doc_id, len(text), len(tokenizer.encode(text).ids), text[:-1].count("\n") + 1)
        for doc_id, text in enumerate(text or "" for text in texts)
    ]


def test_counts_by_field_name_and_handles_empty_input_and_invalid_rule(spark):
    schema = "doc_id long, title string, body string"
    docs_df = documents(spark, [(1, "A title", "The body"), (2, None, "Body")], schema)
    counts_df = count_tokens_by_field(docs_df, ["title", "body"], separator="\n")
    assert collect_sorted_tuples(counts_df, "doc_id", "field", "n_tokens") == [
        (1, "body", 2),
        (1, "title", 3),
        (2, "body", 1),
        (2, "title", 1),
    ]
    assert count_tokens_by_field(documents(spark, [], schema), ["body"]).collect() == []
    with pytest.raises(ValueError, match="rule"):
        count_tokens_by_field(docs_df, ["body"], rule="random")


def test_sample_document_totals_match_reference_tokenizer(spark, sample_folder):
    tokenizer = load_reference_tokenizer()
    totals_df = token_counts(spark, sample_folder).groupBy("doc_id").sum("n_tokens")
    assert dict(totals_df.collect()) == {
        row["doc_id"]: len(tokenizer.encode(row["text"]).ids)
        for row in read_sample_rows(sample_folder, "documents")
    }
