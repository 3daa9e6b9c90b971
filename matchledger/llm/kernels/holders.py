"""Prune candidate matches for a frequent seed before alignment, with no false negatives."""

from functools import cached_property
from math import gcd
from typing import NamedTuple

import numpy as np

from matchledger.llm.kernels.chaining import PassageRules
from matchledger.llm.kernels.extension import NO_SOURCE_WORD, WordSequences
from matchledger.llm.kernels.hashing import factorize
from matchledger.llm.kernels.ragged import Ragged, sizes_to_offsets, ranges

_TRIGRAM_SIZE = 3
_MULTIPLIER = np.uint32(0x9E3779B1)
# Computing a bound uses about 600 bytes per pair of sites.
_BOUNDS_PER_BATCH = 2**15
_QUERIES_PER_BATCH = 256
_RUNS_PER_BATCH = 1024


class Sites(NamedTuple):
    """Seed occurrences: single seeds or consecutive identical seeds, as in a repeated-word run.

    Each site spans the words from `starts` to `ends`. `lows` and `highs` bound its passages.
    """

    starts: np.ndarray
    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    regions: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Sites":
        return Sites(*(column[indices] for column in self))


def hash_to_slots(words: np.ndarray, width: int, n_bits: int) -> np.ndarray:
    """Compute a cheap `n_bits`-bit hash of each window of `width` words along the first axis."""
    slots = words[: max(len(words) - width + 1, 0)] * _MULTIPLIER
    for offset in range(1, width):
        slots ^= words[offset : offset + len(slots)]
        slots *= _MULTIPLIER
    slots >>= 32 - n_bits
    return slots


def _remove_run_word(words: np.ndarray, runs: Sites) -> tuple[np.ndarray, ...]:
    """Return the context of each repeated-word run, with the repeated word removed.

    Also returns the runs' starts, ends, lows and highs in the filtered context, the removal counts
    before each run's start and from the start onward, and whether the removals were contiguous.
    """
    _, first_indices, inverse = np.unique(
        runs.starts, return_index=True, return_inverse=True
    )
    starts, _, lows, highs, _ = runs.take(first_indices)
    context = words[ranges(lows, highs - lows)]
    offsets = sizes_to_offsets(highs - lows)
    keep_mask = context != words[starts].repeat(highs - lows)
    removed = Ragged(np.arange(len(context)), offsets).where(~keep_mask)
    spans = (
        removed.values[removed.offsets[1:] - 1] - removed.values[removed.offsets[:-1]]
    )
    run_starts = offsets[:-1] + starts - lows
    positions = np.stack([run_starts, run_starts, offsets[:-1], offsets[1:]])
    n_removed = removed.values.searchsorted(positions)
    counts = n_removed[[0, 3]] - n_removed[[2, 0]]
    run_arrays = positions - n_removed, counts.astype(np.int32), spans < removed.sizes
    return context[keep_mask], *(array[..., inverse] for array in run_arrays)


class RunPairs:
    """Site pairs, with the minimum number of run words that a passage must match exactly.

    Removing the repeated word from both texts never adds an edit to an alignment, so a single
    alignment of the remaining words bounds the alignments through every seed pair in two runs.
    """

    def __init__(
        self, rules: PassageRules, words: np.ndarray, own: Sites, candidates: Sites
    ):
        self._rules, n_pairs = rules, len(own.starts)
        self._least = np.zeros(n_pairs, int)
        self._counts = np.zeros((2, 2, n_pairs), int)
        sizes = own.ends - own.starts + candidates.ends - candidates.starts
        if not len(runs := np.flatnonzero(sizes > 2 * rules.seed_words)):
            return
        text, positions, counts, is_contiguous = _remove_run_word(words, own.take(runs))
        source, source_positions, source_counts, _ = _remove_run_word(
            words, candidates.take(runs)
        )
        self._counts[..., runs] = counts, source_counts
        sequences = WordSequences(rules, np.concatenate([text, source]))
        for start in range(0, len(runs), _RUNS_PER_BATCH):
            batch = slice(start, start + _RUNS_PER_BATCH)
            flanks = sequences.flanks(*positions[:, batch])
            ends = sequences.ends(
                flanks, sequences.flanks(*(source_positions[:, batch] + len(text)))
            )
            before, after = np.hsplit(flanks, 2)
            before = sequences.read(before, rules.core_edits + 1)
            after = sequences.read(after, rules.core_edits + 1, NO_SOURCE_WORD)
            # `ends` underestimates a passage that ends in another run of the word, or that aligns a
            # word before the run with one after it. In those cases, rely only on its matched words.
            is_complete = is_contiguous[batch] & ~(before[:, None] == after).any(
                axis=(0, 1)
            )
            n_words = counts[:, batch].sum(axis=0, dtype=np.int32)
            self._least[runs[batch]] = self._least_kept(
                *np.hsplit(ends[0], 2), n_words, is_complete
            )

    def _least_kept(
        self,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
        n_words: np.ndarray,
        is_complete: np.ndarray,
    ) -> np.ndarray:
        rules, min_matches = self._rules, n_words + 1
        right_edits, pair = np.nonzero(
            right_sizes >= (rules.least_words - n_words - left_sizes.max(0)).clip(0)
        )
        left_edits, indices = np.nonzero((left_sizes >= 0).take(pair, axis=1))
        right_edits = right_edits[indices]
        pair = pair[indices]
        sizes = left_sizes[left_edits, pair] + right_sizes[right_edits, pair]
        edits = left_edits + right_edits
        min_sizes = -(-100 * edits // max(rules.error_percent, 1))
        is_feasible = sizes + n_words[pair] >= np.maximum(
            min_sizes, is_complete[pair] * rules.min_words
        )
        n_matches = np.maximum(min_sizes - edits, rules.least_words) - sizes
        np.minimum.at(
            min_matches,
            pair[is_feasible],
            n_matches[is_feasible].astype(min_matches.dtype),
        )
        return min_matches

    def may_align(self) -> np.ndarray:
        """Return a mask of the pairs that may have a passage through any of their seeds."""
        return self._counts.sum(axis=1).min(axis=0) >= self._least

    def may_align_at(self, pairs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Like `may_align`, but for the seeds at `offsets` within both sites.

        Words only align with words on the same side of the seed.
        """
        before, after = self._counts.take(pairs, axis=2).swapaxes(0, 1)
        return (before + offsets).min(axis=0) + (after - offsets).min(
            axis=0
        ) >= self._least[pairs]


class TrigramIndex:
    """Inverted index from word trigrams to the regions that contain them.

    A passage shares a known minimum number of trigrams with its source, more than a short line has.
    Frequent trigrams, such as the line's own, count as matches for all candidates without a lookup.
    """

    def __init__(self, rules: PassageRules, sequences: WordSequences, regions: Ragged):
        self._rules = rules
        self._strands = sequences
        self._n_regions = len(regions)
        self._n_bits = min(len(regions.values).bit_length(), 32)
        keys = hash_to_slots(regions.values, _TRIGRAM_SIZE, self._n_bits).astype(
            np.uint64
        )
        keys <<= 32
        keys |= np.arange(len(regions), dtype=np.uint32).repeat(regions.sizes)[
            : len(keys)
        ]
        keys.sort()
        keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
        self._regions = keys.astype(np.uint32)
        keys >>= 32
        self._counts = np.bincount(
            keys.view(np.int64), minlength=2**self._n_bits
        ).astype(np.int32)
        self._ends = self._counts.cumsum(dtype=np.int32)

    @cached_property
    def _weights(self) -> np.ndarray:
        """Trigram weights by distance from the seed: 1 / trigrams required at that passage length."""
        rules = self._rules
        sizes = np.arange(rules.seed_words + 2 * rules.margin + 1).clip(rules.min_words)
        min_trigrams = np.minimum.accumulate(
            rules.least_intact(_TRIGRAM_SIZE, sizes)[::-1]
        )[::-1]
        return 1 / min_trigrams[rules.seed_words :][: rules.margin + 1]

    @staticmethod
    def can_tell(rules: PassageRules) -> bool:
        """Return whether the rules guarantee an exact trigram match in every passage and seed."""
        sizes = np.arange(rules.min_words, rules.seed_words + 2 * rules.margin + 1)
        return (
            rules.seed_words >= _TRIGRAM_SIZE
            and rules.least_intact(_TRIGRAM_SIZE, sizes).min() > 0
        )

    def are_enough(self, queries: Sites, candidates: Sites) -> np.ndarray:
        """Return a (query, candidate) mask of pairs that share enough trigrams for a passage."""
        rules = self._rules
        n_queries = len(queries.starts)
        regions, columns = np.unique(candidates.regions, return_inverse=True)
        region_to_column = np.full(self._n_regions, len(regions))
        region_to_column[regions] = np.arange(len(regions))
        inner_bounds = (
            queries.starts + _TRIGRAM_SIZE - 1,
            queries.ends - _TRIGRAM_SIZE + 1,
        )
        flanks = self._strands.flanks(*inner_bounds, queries.lows, queries.highs)
        words = self._strands.read(flanks, rules.margin + _TRIGRAM_SIZE - 1)
        left_slots = hash_to_slots(
            words[::-1, :n_queries], _TRIGRAM_SIZE, self._n_bits
        )[::-1]
        slots = np.vstack(
            [
                left_slots,
                hash_to_slots(words[:, n_queries:], _TRIGRAM_SIZE, self._n_bits),
            ]
        ).T
        in_bounds = np.arange(rules.margin) <= flanks[1][:, None] - _TRIGRAM_SIZE
        counts = self._counts.take(slots) * np.hstack(np.vsplit(in_bounds, 2))
        weights = np.tile(self._weights[1:], 2)
        is_frequent = counts > len(regions) // 3 + 8
        base_scores = (is_frequent * weights).sum(axis=1) + (
            queries.ends - inner_bounds[0]
        ) * self._weights[0]
        thresholds = 1 - 1e-9 - base_scores[:, None]
        rows, positions = np.nonzero((counts > 0) & ~is_frequent & (thresholds > 0))
        counts = counts[rows, positions]
        width = len(regions) + 1
        hits = self._regions.take(
            ranges(self._ends.take(slots[rows, positions]) - counts, counts)
        )
        cells = region_to_column.take(hits) + (rows * width).repeat(counts)
        scores = np.bincount(
            cells, weights[positions].repeat(counts), n_queries * width
        )
        return (scores.reshape(n_queries, width) >= thresholds).take(columns, axis=1)


class WordDistanceIndex:
    """Distance from a seed to each word's nearest occurrence, per candidate and side.

    If a word only occurs farther from the seed in the candidate than in the query, matching it
    costs at least the difference in edits. If the seed is a single repeated word, that word is
    excluded from all distances, so one bound covers every seed pair in two runs.
    """

    def __init__(
        self, rules: PassageRules, sequences: WordSequences, candidates: Sites
    ):
        self._rules = rules
        self._strands = sequences
        self._n_holders = len(candidates.starts)
        seed = sequences.words[candidates.starts[0] :][: rules.seed_words]
        self._repeated = seed[0] if (seed == seed[0]).all() else None
        self._kind = np.min_scalar_type(rules.margin + rules.core_edits + 2)
        self._words, self._distances = self._around(candidates)
        divisor = gcd(rules.error_percent, 100)
        self._word_gain = rules.error_percent // divisor
        self._edit_cost = 100 // divisor

    def _around(self, sites: Sites) -> tuple[np.ndarray, np.ndarray]:
        """Return flank words and their distances from the site, indexed by (position, side, site)."""
        words = self._strands.read(self._strands.flanks(*sites[:4]), self._rules.margin)
        words = words.reshape(len(words), 2, len(sites.starts))
        if self._repeated is None:
            positions = np.arange(len(words), dtype=self._kind)[:, None, None]
            return words, np.broadcast_to(positions, words.shape)
        is_counted = words != self._repeated
        return words, is_counted.cumsum(axis=0, dtype=self._kind) - is_counted

    def _nearest(
        self, queries: Sites, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a distance table with one column per candidate, and each word's row index."""
        rules = self._rules
        n_bits = min(words.size.bit_length() + 4, 32)
        is_query_slot = np.zeros(2**n_bits, bool)
        is_query_slot[hash_to_slots(words, 1, n_bits)] = True
        hits = np.flatnonzero(is_query_slot.take(hash_to_slots(self._words, 1, n_bits)))
        codes = factorize(np.concatenate([words.ravel(), self._words.take(hits)]))[1]
        query_codes, codes = np.split(codes.astype(np.int64), [words.size])
        in_candidates = np.bincount(codes, minlength=query_codes.max() + 1) > 0
        # Row 0 is for words absent from every candidate; the last row is for zero-cost words.
        code_to_row = in_candidates.cumsum() * in_candidates
        shape = 2 * (in_candidates.sum() + 1) + 1, self._n_holders
        table = np.full(shape, rules.margin + rules.core_edits + 1, self._kind)
        cells = code_to_row[codes] * 2 * self._n_holders + hits % (2 * self._n_holders)
        np.minimum.at(table.ravel(), cells, self._distances.take(hits))
        table[-1] = 0
        rows = 2 * code_to_row[query_codes].reshape(words.shape) + [[0], [1]]
        if self._repeated is not None:
            rows[words == self._repeated] = -1
        # A passage's first word may align with a source word located after the seed's start.
        last_starts = queries.ends - rules.seed_words
        lookahead = self._strands.read(
            np.stack([last_starts, queries.highs - last_starts]), rules.core_edits + 1
        )
        for offset, row in enumerate(words[: rules.core_edits, 0]):
            rows[
                offset, 0, (lookahead[: rules.core_edits - offset] == row).any(axis=0)
            ] = -1
        return table, rows

    def are_near_enough(self, queries: Sites, n_candidates: int) -> np.ndarray:
        """For each query, flag which of the first `n_candidates` could match within the edit limit."""
        masks = []
        chunk_size = max(_BOUNDS_PER_BATCH // self._n_holders, 1)
        for batch_start in range(
            0,
            len(queries.starts),
            batch_size := min(8 * chunk_size, _QUERIES_PER_BATCH),
        ):
            sites = queries.take(slice(batch_start, batch_start + batch_size))
            words, distances = self._around(sites)
            table, rows = self._nearest(sites, words)
            table = np.ascontiguousarray(table[:, :n_candidates])
            flank_sizes = np.stack(
                [sites.starts - sites.lows, sites.highs - sites.ends]
            )
            rows[np.arange(len(rows))[:, None, None] >= flank_sizes] = 0
            for start in range(0, len(sites.starts), chunk_size):
                chunk = slice(start, start + chunk_size)
                gains = self._gains(
                    table, rows[..., chunk], distances[..., chunk, None]
                )
                masks.append(self._reach(gains, (sites.ends - sites.starts)[chunk]))
        return np.concatenate(masks)

    def _gains(
        self, table: np.ndarray, rows: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        """Bound each flank's remaining error budget, indexed by (length, side, query, candidate)."""
        rules = self._rules
        dtype = np.min_scalar_type(-2 * self._edit_cost * np.iinfo(self._kind).max)
        gains = np.empty((len(rows) + 1, *rows.shape[1:], table.shape[1]), dtype)
        gains[0] = 0
        edits = np.zeros(gains.shape[1:], self._kind)
        for size, (row, distance) in enumerate(zip(rows, distances), 1):
            edits_to_match = np.maximum(table.take(row, axis=0), edits + distance)
            edits_to_match -= distance
            edits += 1
            np.minimum(edits, edits_to_match, out=edits)
            np.multiply(edits_to_match, -self._edit_cost, out=gains[size], dtype=dtype)
            gains[size] += size * self._word_gain
            if size % 8 == 0 and edits.min() > rules.core_edits:
                return gains[: size + 1]
        return gains

    def _reach(self, gains: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Check whether a site and its two flanks reach the minimum length within the error rate."""
        rules = self._rules
        left_gains = gains[:, 0]
        right_gains = gains[:, 1]
        for size in reversed(range(len(right_gains) - 1)):
            np.maximum(right_gains[size], right_gains[size + 1], out=right_gains[size])
        min_right_sizes = (
            rules.min_words - sizes - np.arange(len(left_gains))[:, None]
        ).clip(0)
        best = np.full_like(left_gains[0], np.iinfo(gains.dtype).min)
        queries = np.arange(len(sizes))
        for gain, remaining in zip(
            left_gains, min_right_sizes.clip(max=len(right_gains) - 1)
        ):
            np.maximum(
                best,
                gain
                + (
                    right_gains[remaining, queries]
                    if remaining.any()
                    else right_gains[0]
                ),
                out=best,
            )
        return best >= -self._word_gain * sizes[:, None]
