"""Batched seed-and-extend alignment of anchor chains."""

from collections.abc import Iterable, Sequence

import numpy as np

from matchledger.llm.kernels.chaining import Anchor, Passage, PassageRules
from matchledger.llm.kernels.extension import WordSequences
from matchledger.llm.kernels.holders import RunPairs, Sites
from matchledger.llm.kernels.ragged import sizes_to_offsets, ranges, chunk_by_size

_WORDS_PER_BATCH = 2**21


def align(
    rules: PassageRules,
    chains: Sequence[tuple[np.ndarray, np.ndarray, Iterable[Anchor]]],
) -> list[list[Passage]]:
    """Return aligned passages for each (words, source, chain) by extending its long segments.

    Segments are merged greedily, so any seed not covered by the resulting passages is extended
    separately.
    """
    texts = [text for chain in chains for text in chain[:2]]
    sequences = WordSequences(rules, np.concatenate([np.zeros(0, np.uint32), *texts]))
    offsets = sizes_to_offsets(list(map(len, texts)))
    bounds = np.stack([offsets[:-1:2], offsets[1::2], offsets[1::2], offsets[2::2]])
    base_offsets = bounds[[0, 0, 2, 2, 0]] * [[1], [1], [1], [1], [0]]
    passages_by_chain = [[] for _ in chains]
    is_covered = np.zeros(offsets[-1], bool)

    def extend_segments(
        chain_ids: np.ndarray, segments: np.ndarray, skip_covered: bool
    ) -> None:
        passages, is_found, _ = sequences.extend(segments, bounds[:, chain_ids])
        table = np.vstack(
            [
                chain_ids,
                segments[:2],
                passages[:2],
                passages - base_offsets[:, chain_ids],
            ]
        )
        for chain_id, x, x_end, start, end, *passage in table.T[is_found].tolist():
            if not (skip_covered and is_covered[x:x_end].all()):
                passages_by_chain[chain_id].append(Passage(*passage))
                is_covered[start:end] = True

    long_segments = []
    anchors = []
    seed_length = rules.seed_words
    for chain_id, (words, source, chain) in enumerate(chains):
        segments, chain_anchors = rules.parts_along(
            memoryview(words), memoryview(source), chain
        )
        long_segments += [
            (chain_id, *seg) for seg in segments if seg.x_end - seg.x >= rules.min_words
        ]
        anchors += [(chain_id, *anchor) for anchor in chain_anchors]
    table = np.array(long_segments, np.int64).reshape(-1, 6).T
    extend_segments(table[0], table[1:] + base_offsets[:, table[0]], skip_covered=False)

    chain_ids, x, y = np.array(anchors, np.int64).reshape(-1, 3).T
    seeds = (
        np.stack([x, x + seed_length, y, y + seed_length, np.zeros_like(x)])
        + base_offsets[:, chain_ids]
    )
    word_offsets = np.arange(seed_length)[:, None]

    def filter_uncovered(seed_indices: np.ndarray) -> np.ndarray:
        return seed_indices[
            ~is_covered[seeds[0, seed_indices] + word_offsets].all(axis=0)
        ]

    pending = filter_uncovered(
        np.flatnonzero((seeds[1:4:2] <= bounds[1::2, chain_ids]).all(axis=0))
    )
    is_equal = np.equal(
        *(sequences.words[seeds[row, pending] + word_offsets] for row in (0, 2))
    )
    pending, seeds_per_chain = pending[is_equal.all(axis=0)], 1
    pending = pending[
        _may_align(rules, sequences, seeds[:, pending], bounds[:, chain_ids[pending]])
    ]
    while len(pending):
        in_batch = ranges(0, np.bincount(chain_ids[pending])) < seeds_per_chain
        extend_segments(
            chain_ids[pending[in_batch]], seeds[:, pending[in_batch]], skip_covered=True
        )
        pending, seeds_per_chain = (
            filter_uncovered(pending[~in_batch]),
            2 * seeds_per_chain,
        )
    return passages_by_chain


def _may_align(
    rules: PassageRules, sequences: WordSequences, seeds: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return a mask that prunes seeds that can't align.

    Seeds in a run of one repeated word that share a source position are checked as a group.
    """
    run_starts = np.flatnonzero(
        (np.diff(seeds[0:3:2], prepend=-2) != [[1], [0]]).any(axis=0)
    )
    run_lengths = np.diff(run_starts, append=seeds.shape[1])
    masks = [np.zeros(0, bool)]
    query_sites = Sites(
        seeds[0, run_starts],
        seeds[1, run_starts + run_lengths - 1],
        *bounds[:2, run_starts],
        run_starts
    )
    source_sites = Sites(*seeds[2:4, run_starts], *bounds[2:, run_starts], run_starts)
    for chunk in chunk_by_size(source_sites.highs - query_sites.lows, _WORDS_PER_BATCH):
        run_pairs = RunPairs(
            rules, sequences.words, query_sites.take(chunk), source_sites.take(chunk)
        )
        pair_indices = np.arange(len(run_lengths[chunk])).repeat(run_lengths[chunk])
        masks.append(
            run_pairs.may_align_at(
                pair_indices, np.outer([1, 0], ranges(0, run_lengths[chunk]))
            )
        )
    return np.concatenate(masks)
