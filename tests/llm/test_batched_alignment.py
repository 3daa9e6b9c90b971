"""Tests for batched alignment, using synthetic texts and deliberately corrupted copies."""

import numpy as np
import pytest

from matchledger.llm.kernels import tiles
from matchledger.llm.kernels.chaining import PassageRules
from matchledger.llm.kernels.extension import WordSequences
from matchledger.llm.kernels.hashing import sort_hashes
from matchledger.llm.kernels.ragged import sizes_to_offsets
from matchledger.llm.kernels.tiles import Region, Tile

RULES = PassageRules()


def prose(rng: np.random.Generator, size: int) -> np.ndarray:
    return (rng.pareto(0.6, size) * 12 % 50_000 + 1).astype(np.uint32)


def chant(rng: np.random.Generator, size: int) -> np.ndarray:
    return rng.integers(1, 9, size, np.uint32).repeat(rng.integers(1, 30, size))[:size]


def corrupt_words(rng: np.random.Generator, words: np.ndarray) -> np.ndarray:
    edit_rate = rng.uniform(0, 0.12)
    edited = words.repeat(
        rng.choice(3, len(words), p=[edit_rate, 1 - 2 * edit_rate, edit_rate])
    )
    return np.where(
        rng.random(len(edited)) < edit_rate, prose(rng, len(edited)), edited
    )


def make_regions_with_shared_line(
    rng: np.random.Generator, n_texts: int, size: int
) -> list[Region]:
    """Build regions sharing one line; every fifth has an edited copy of an earlier one's context."""
    line = np.arange(60_000, 60_000 + size, dtype=np.uint32)
    contexts = []
    for i in range(n_texts):
        context = [prose(rng, rng.integers(90)) for _ in "ab"]
        contexts.append(
            [corrupt_words(rng, side) for side in contexts[-3]]
            if i % 5 > 3
            else context
        )
    return [
        Region(i, 0, 0, np.concatenate([prefix, line, suffix]), [len(prefix)])
        for i, (prefix, suffix) in enumerate(contexts)
    ]


@pytest.mark.parametrize("rules", [RULES, PassageRules(20, 10), PassageRules(30, 0)])
@pytest.mark.parametrize("text", [prose, chant])
def test_batched_seed_extension_matches_sequential_extension(rules, text):
    rng = np.random.default_rng(1)
    texts = []
    positions = []
    for _ in range(300):
        context, seed = [text(rng, rng.integers(220)) for _ in "ab"], text(rng, 4)
        for prefix, suffix in [corrupt_words(rng, side) for side in context], context:
            texts.append(np.concatenate([prefix, seed, suffix]))
            positions.append(len(prefix))
    offsets = sizes_to_offsets(list(map(len, texts)))
    bounds = np.stack([offsets[:-1:2], offsets[1::2], offsets[1::2], offsets[2::2]])
    x, y = np.reshape(positions, (-1, 2)).T
    base_offsets = np.stack([*bounds[[0, 0, 2, 2]], 0 * x])
    seeds = np.stack([x, x + 4, y, y + 4, 0 * x]) + base_offsets
    passages, is_found, _ = WordSequences(rules, np.concatenate(texts)).extend(
        seeds, bounds
    )
    rows = zip((passages - base_offsets).T, is_found)
    actual = [tuple(row) if has_passage else None for row, has_passage in rows]
    word_lists = [words.tolist() for words in texts]
    assert actual == list(
        map(rules.passage_through, word_lists[::2], word_lists[1::2], x, y)
    )
    assert is_found.any() and not is_found.all()


@pytest.mark.parametrize("line_words", [None, 10, 25, 36, 45])
def test_candidate_pruning_preserves_all_sources(line_words, monkeypatch):
    rng = np.random.default_rng(2)
    if line_words:
        regions = make_regions_with_shared_line(rng, 150, line_words)
    else:
        regions = [
            Region(n, 0, 0, chant(rng, 90), [rng.integers(87)]) for n in range(150)
        ]

    def find_hits_at_seed_positions() -> set[tiles.SeedHit]:
        hits = Tile(RULES, regions).search(regions)
        return {hit for hit in hits if hit.seed[2] in regions[hit.seed[0]].places}

    hits_with_pruning = find_hits_at_seed_positions()
    monkeypatch.setattr(tiles, "_FEW_PAIRS", 10**9)
    monkeypatch.setattr(tiles.RunPairs, "_least_kept", lambda *_: 0)
    assert hits_with_pruning and hits_with_pruning == find_hits_at_seed_positions()


def test_regions_with_shared_line_are_not_aligned_pairwise(monkeypatch):
    regions = make_regions_with_shared_line(np.random.default_rng(3), 3000, 13)
    batch_sizes = []
    original_extend = WordSequences.extend

    def spy_extend(sequences, seeds, bounds):
        batch_sizes.append(seeds.shape[1])
        return original_extend(sequences, seeds, bounds)

    monkeypatch.setattr(WordSequences, "extend", spy_extend)
    monkeypatch.delattr(PassageRules, "passage_through")
    source_by_doc = {
        hit.seed[0]: hit.source_id for hit in Tile(RULES, regions).search(regions)
    }
    assert len(source_by_doc) > 400 and all(
        source == n - 3 for n, source in source_by_doc.items()
    )
    assert sum(batch_sizes) < len(regions) and len(batch_sizes) < 30


def test_regions_do_not_match_across_tiles():
    words = np.arange(1, 61, dtype=np.uint32)
    tile = Tile(RULES, [Region(n, 0, 0, words, tile=n) for n in range(2)])
    hits = tile.search([Region(10 + n, 0, 0, words, [0], tile=n) for n in range(3)])
    assert sorted((hit.seed[0], hit.source_id) for hit in hits) == [(10, 0), (11, 1)]


@pytest.mark.parametrize("largest", [1, 300, 2**64 - 1])
def test_sorts_hashes_that_differ_only_in_low_bits(largest):
    hashes = np.random.default_rng(4).integers(0, largest, 1000, np.uint64)
    order, sorted_hashes = sort_hashes(hashes)
    assert sorted(order) == list(range(1000))
    assert hashes[order].tolist() == sorted_hashes.tolist() == sorted(hashes.tolist())
