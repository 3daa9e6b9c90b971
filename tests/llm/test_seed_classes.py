"""The texts in these tests are synthetic, and their copies are deliberately corrupted."""

import random

import numpy as np
import pyarrow as pa
import pytest

from matchledger.llm.kernels.chaining import PassageRules
from matchledger.llm.kernels.seed_classes import deal_seeds, list_runs, match_seeds
from matchledger.llm.kernels.tiles import Region, Tile

RULES = PassageRules()
N_BUCKETS = 3


def numbered(prefix: str, size: int) -> list[str]:
    return [f"{prefix}w{i}" for i in range(size)]


def sort_by_bucket(batches) -> list[pa.RecordBatch]:
    sort_keys = [("bucket", "ascending"), ("is_spare", "ascending")]
    batches = list(batches)
    return batches and pa.Table.from_batches(batches).sort_by(sort_keys).to_batches()


def make_bucketed_seeds(texts: list[list[str]]) -> list[pa.RecordBatch]:
    rows = [{"doc_id": n, "text": " ".join(text)} for n, text in enumerate(texts)]
    batch = pa.RecordBatch.from_pylist(rows[::-1])
    return sort_by_bucket(deal_seeds(RULES, N_BUCKETS, range(N_BUCKETS), [batch]))


def collect_shared_runs(texts: list[list[str]]) -> list[dict]:
    batches = list_runs(
        sort_by_bucket(match_seeds(RULES, N_BUCKETS, make_bucketed_seeds(texts)))
    )
    return [run for batch in batches for run in batch.to_pylist()]


def test_seeds_are_packed_one_row_per_bucket_and_matched_as_runs():
    texts = [numbered("a", 640)] * 2
    assert sum(map(len, make_bucketed_seeds(texts))) == N_BUCKETS
    runs = [
        (r["x"], r["source_id"], r["y"], r["size"])
        for r in collect_shared_runs(texts)
        if r["doc_id"]
    ]
    assert sorted(runs) == [(x, 0, x, min(64, 631 - x)) for x in range(0, 640, 64)]


def test_short_phrase_in_unrelated_texts_does_not_match():
    phrase = numbered("phrase", 4)
    assert (
        collect_shared_runs(
            [numbered(f"a{n}", 30) + phrase + numbered(f"b{n}", 30) for n in "xy"]
        )
        == []
    )


def test_matches_with_ten_edits_in_fifty_words_regardless_of_position():
    rng, texts = random.Random(1), []
    for case in range(400):
        sizes = [3] * 11
        for i in rng.choices(range(11), k=7) if case else [10] * 7:
            sizes[i] += 1
        source, copy = [], []
        for i, size in enumerate(sizes):
            n_deleted, n_inserted = (
                rng.choice([(1, 1), (1, 0), (0, 1)]) if i else (0, 0)
            )
            source += numbered(f"old{case}r{i}", n_deleted) + numbered(
                f"c{case}r{i}", size
            )
            copy += numbered(f"new{case}r{i}", n_inserted) + numbered(
                f"c{case}r{i}", size
            )
        texts += [source, copy]
    pairs = {(run["doc_id"], run["source_id"]) for run in collect_shared_runs(texts)}
    assert pairs == {(doc_id, doc_id // 2 * 2) for doc_id in range(len(texts))}


def test_documents_sharing_frequent_line_match_first_occurrence():
    texts = [numbered("line", 12)] * 500
    assert any(
        True in batch["is_spare"].to_pylist() for batch in make_bucketed_seeds(texts)
    )
    runs = [
        (run["doc_id"], run["source_id"], run["size"])
        for run in collect_shared_runs(texts)
    ]
    assert sorted(runs) == [(doc_id, 0, 3) for doc_id in range(500)]


def test_tile_search_matches_brute_force_on_repetitive_texts():
    rng, match_flags = np.random.default_rng(1), []
    for _ in range(25):
        source, target = (
            rng.integers(1, 5, 4, np.uint32).repeat(rng.integers(8, 24, 4))
            for _ in "ab"
        )
        texts = target.tolist(), source.tolist()
        pairs = ((x, y) for x in range(len(target)) for y in range(len(source)))
        match_flags.append(any(RULES.passage_through(*texts, x, y) for x, y in pairs))
        tile = Tile(RULES, [Region(0, 0, 0, source)])
        assert (
            any(tile.search([Region(1, 0, 0, target, range(len(target)))]))
            == match_flags[-1]
        )
    assert any(match_flags) and not all(match_flags)


@pytest.mark.parametrize("n_holders", [1, 20])
def test_alignment_can_start_after_first_seed_of_shared_line(n_holders):
    line = list(range(1, 48))
    target = np.array([line[6], 100, 101, *line], np.uint32)
    sources = [
        Region(n, 0, 0, np.array([200 + n, *line], np.uint32)) for n in range(n_holders)
    ]
    matches = Tile(RULES, sources).search([Region(99, 0, 0, target, range(3, 41))])
    assert [match[1:] for match in matches] == [(0, (0, 50, 7, 48, 9))]
