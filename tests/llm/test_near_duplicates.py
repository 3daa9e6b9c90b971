import re
from itertools import combinations

import duckdb
import pytest

from matchledger.llm.kernels.min_max_hash import SimilarityConfig
from matchledger.llm.near_duplicates import (
    BLOCK_BYTES,
    drop_near_duplicates,
    find_near_duplicates,
)
from matchledger.llm.plain_sql import NEAR_DUPLICATE_GROUPS
from matchledger.llm.queries import near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    broadcast_limit,
    documents,
    apply_random_edits,
    in_order,
    generate_text,
    to_string_array,
    collect_sorted_tuples,
    words,
)


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, 1))
    } - {()}


def brute_force_groups(
    texts: list, shingle_size: int, is_candidate_pair=lambda a, b: True
) -> list[tuple]:
    shingle_sets, labels = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if (
            n_shared
            and 100 * n_shared >= 80 * len(shingle_sets[a] | shingle_sets[b])
            and is_candidate_pair(a, b)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def make_overlapping_texts() -> list[str]:
    """Build a cluster of edited copies, a chain of sliding windows, and texts sharing one passage."""
    base_words = words(1, 120)
    passage = generate_text(2, 70)
    chain_words = words(3, 400)
    texts = [
        " ".join(apply_random_edits(base_words, seed % 7, seed))
        for seed in range(110, 0, -1)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    return texts + [
        f"{passage} {generate_text(100 + seed, 4 + seed)}" for seed in range(40)
    ]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 8192])
def test_groups_match_brute_force(spark, block_bytes):
    texts = (
        make_overlapping_texts()
        + EDGE_CASE_TEXTS * 2
        + ["Two words", "two\tWORDS", "É", "é"]
    )
    actual = find_near_duplicates(
        documents(spark, enumerate(texts)), block_bytes=block_bytes
    )
    assert collect_sorted_tuples(actual) == brute_force_groups(texts, 5)


def test_links_similar_pairs_even_with_only_one_shared_bucket(spark):
    texts = make_overlapping_texts()
    config = SimilarityConfig(n_bands=2, band_rows=2)
    buckets = [
        set(row["buckets"])
        for row in config.sketches(to_string_array(texts)).to_pylist()
    ]
    groups = find_near_duplicates(documents(spark, enumerate(texts)), config, 40_000)
    actual = dict(collect_sorted_tuples(groups, "doc_id", "component_id"))
    candidate_groups = brute_force_groups(
        texts, 5, lambda a, b: buckets[a] & buckets[b]
    )
    exact_labels = {
        doc_id: label for doc_id, _, label, _ in brute_force_groups(texts, 5)
    }
    assert all(
        actual[doc_id] == actual[label] for doc_id, _, label, _ in candidate_groups
    )
    assert all(
        exact_labels[doc_id] == exact_labels[label] for doc_id, label in actual.items()
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    base_words = words(5, 14)
    long_text = generate_text(6, 150_000)
    texts = [" ".join(base_words), " ".join(base_words[:12]), " ".join(base_words[:9])]
    texts += [long_text, f"{long_text} more", f"{long_text} {generate_text(7, 50_000)}"]
    actual = find_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(actual, "doc_id", "component_id") == list(
        enumerate([0, 0, 2, 3, 3, 5])
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    config = SimilarityConfig(shingle_words=1)
    pairs = [(f"a{n} b{n} c{n}", f"b{n} c{n} d{n}") for n in range(3000)]
    left, right = (
        config.signatures(config.sets(to_string_array(texts))) for texts in zip(*pairs)
    )
    estimates = (left == right).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / len(left)


def test_deduplication_preserves_columns_and_keeps_one_copy(spark):
    repeated_text = generate_text(1, 30)
    unique_text = generate_text(2, 30)
    docs = documents(
        spark,
        [
            (-7, repeated_text),
            (-7, repeated_text),
            (3, repeated_text),
            (None, repeated_text),
            (4, unique_text),
            (5, None),
            (6, None),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id") == [
        (None,),
        (-7,),
        (4,),
        (5,),
        (6,),
    ]


def test_deduplication_keeps_same_rows_above_broadcast_limit(spark):
    texts = (
        make_overlapping_texts()
        + EDGE_CASE_TEXTS
        + [generate_text(n % 30, 20) for n in range(60)]
        + [generate_text(99, 20)] * 100
    )
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    with broadcast_limit(spark, 1000):
        deduplicated = drop_near_duplicates(docs)
        actual = collect_sorted_tuples(deduplicated, "doc_id")
    assert deduplicated.columns == docs.columns
    assert actual == [
        (None,),
        *(
            (doc_id,)
            for doc_id, *_, is_canonical in brute_force_groups(texts, 5)
            if is_canonical
        ),
    ]


def test_empty_table_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_groups_match_reference_sql(spark, sample_folder):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_folder}/documents.parquet").create_view("documents")
    expected = in_order(conn.sql(NEAR_DUPLICATE_GROUPS).fetchall())
    assert collect_sorted_tuples(near_duplicates(spark, sample_folder)) == expected
