import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchledger.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from matchledger.llm.kernels.pigeonhole import PieceIndex
from matchledger.llm.queries import contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_edit_distance_row,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    to_string_array,
    collect_sorted_tuples,
    words,
)

ITEM_SCHEMA = "item_id long, text string"


@settings(deadline=None, max_examples=200)
@given(st.integers(), st.sampled_from([0, 10, 20, 34]))
def test_finds_all_matches_within_max_edit_distance(seed, edit_percent):
    rng = random.Random(seed)
    items = [rng.choices("ab", k=rng.randrange(22)) for _ in range(5)]
    texts = [rng.choices("aabbc", k=rng.randrange(60)) for _ in range(4)]
    index = PieceIndex(
        to_string_array(list("01234")),
        to_string_array([" ".join(item) for item in items]),
        edit_percent,
    )
    actual = index.search(
        to_string_array([" ".join(text) for text in texts])
    ).to_pylist()
    max_edits = {
        n: edit_percent * len(item) // 100 for n, item in enumerate(items) if item
    }
    for text, matches in zip(texts, actual, strict=True):
        distances = {
            n: min(reference_edit_distance_row(items[n], text, False))
            for n in max_edits
        }
        expected = {n: edits for n, edits in distances.items() if edits <= max_edits[n]}
        assert {int(match["item_id"]): match["edits"] for match in matches} == expected


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 300])
def test_detects_edited_items_regardless_of_block_size(spark, block_bytes):
    first, second = words(1, 20), words(2, 30)
    items = [
        *[(1, " ".join(first))] * 2,
        (None, " ".join(second)),
        (3, None),
        (4, "?!"),
    ]
    uppercased = ", ".join(first).upper()
    heavily_edited = [word if i % 4 else "other" for i, word in enumerate(first)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (1, f"é {uppercased}!! and again {uppercased}"),
        (2, " ".join([*apply_random_edits(second, 6, seed=1), *first])),
        (3, " ".join(heavily_edited)),
        *[(None, generate_text(3, 120_000) + " " + " ".join(first))] * 2,
    ]
    docs = documents(spark, rows)
    benchmark = documents(spark, items, ITEM_SCHEMA)
    actual = find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id: row.n_items for row in actual if row.contaminated} == {
        None: 1,
        1: 1,
        2: 2,
    }
    assert [row.matches for row in actual if row.doc_id == 1] == [
        [(1, 0, 2, 2 + len(uppercased))]
    ]
    clean_docs = drop_contaminated(docs, benchmark, block_bytes=block_bytes)
    assert clean_docs.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_tuples(clean_docs, "doc_id")] == [
        3,
        *range(10, 10 + len(EDGE_CASE_TEXTS)),
    ]


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    result = find_contamination(
        documents(spark, rows), documents(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(result) == [(1, False, 0, [])]
    assert (
        drop_contaminated(
            documents(spark, []), documents(spark, rows, ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_folder):
    items = [
        row["text"].lower() for row in read_sample_rows(sample_folder, "benchmark")
    ]
    assert dict(
        collect_sorted_tuples(
            contamination(spark, sample_folder), "doc_id", "contaminated"
        )
    ) == {
        row["doc_id"]: any(item in row["text"].lower() for item in items)
        for row in read_sample_rows(sample_folder, "documents")
    }
