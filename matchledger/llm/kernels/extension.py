"""Vectorized extension of seeds or partial alignments (parts) into passages, one per array lane.

Results match the scalar implementation, `PassageRules.extend`.
"""

from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from matchledger.llm.kernels.chaining import PassageRules

# Sized so that a batch's distance matrices fit in the CPU cache.
_PARTS_PER_BATCH = 1024
_SCALAR_LANE_THRESHOLD = 8
# Padding sentinels for out-of-bounds positions in a text and its source. They never match a word.
NO_WORD, NO_SOURCE_WORD = 0, 2**32 - 1


class WordSequences:
    """Concatenated words of multiple texts, readable from any position in either direction.

    Parts and passages are 2-D arrays with one row per `Passage` field, and positions that index the
    concatenated words. `bounds` has four rows: text start, text end, source start and source end.
    """

    def __init__(self, rules: PassageRules, words: np.ndarray):
        self._rules, self.words = rules, words
        max_edits = rules.core_edits
        self._depths = sorted(
            [2 * max_edits + 4, 4 * max_edits + 4, rules.margin + 2 * max_edits]
        )

    @cached_property
    def _both_ways(self) -> np.ndarray:
        padding = np.zeros(self._depths[-1], np.uint32)
        words = np.concatenate([self.words, self.words[::-1], padding])
        return words.clip(NO_WORD + 1, NO_SOURCE_WORD - 1, out=words)

    def flanks(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
    ) -> np.ndarray:
        """Return the offsets and lengths of all spans' left flanks, then of their right flanks."""
        return np.block(
            [
                [2 * len(self.words) - starts, ends],
                [starts - text_starts, text_ends - ends],
            ]
        )

    def read(
        self, flanks: np.ndarray, depth: int, fill_value: int = NO_WORD
    ) -> np.ndarray:
        """Return the first `depth` words of each flank as a column, read outwards from its span."""
        words = sliding_window_view(self._both_ways, depth)[flanks[0]]
        if flanks[1].min() < depth:
            np.copyto(
                words,
                np.uint32(fill_value),
                where=np.arange(depth) >= flanks[1][:, None],
            )
        return np.ascontiguousarray(words.T)

    def extend(self, parts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Extend parts and return the passages, a success mask and a near-miss mask.

        A near miss lacks only a matching first word.
        """
        passages, (is_found, is_near_miss) = parts.copy(), np.zeros(
            (2, parts.shape[1]), bool
        )
        for start in range(0, parts.shape[1], _PARTS_PER_BATCH):
            batch = slice(start, start + _PARTS_PER_BATCH)
            is_found[batch], is_near_miss[batch] = self._grow(
                passages[:, batch], bounds[:, batch]
            )
        return passages, is_found, is_near_miss & ~is_found

    def pass_through(
        self, x: np.ndarray, y: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return passages covering the matching seed pairs, and a mask of the pairs that have one.

        A passage may align its first word with a later source word. It then covers the seed
        without aligning it, and only joins the seed's diagonal further along.
        """
        width = self._rules.seed_words
        seeds = np.stack([x, x + width, y, y + width, np.zeros_like(x)])
        passages, is_found, is_near_miss = self.extend(seeds, bounds)
        if self._rules.core_edits and len(near_misses := np.flatnonzero(is_near_miss)):
            indices, steps = self._detours(
                x[near_misses], y[near_misses], bounds[:, near_misses]
            )
            indices = near_misses[indices]
            shifted_seeds = seeds[:, indices] + np.outer([1, 1, 1, 1, 0], steps)
            candidates, is_valid, _ = self.extend(shifted_seeds, bounds[:, indices])
            covering = np.flatnonzero(is_valid & (candidates[0] <= x[indices]))
            indices, first_indices = np.unique(indices[covering], return_index=True)
            passages[:, indices], is_found[indices] = (
                candidates[:, covering[first_indices]],
                True,
            )
        return passages, is_found

    def _detours(
        self, x: np.ndarray, y: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return pair indices and forward offsets of alternative seeds to retry.

        Each alternative starts just after a word that also occurs shortly before the original seed.
        """
        max_edits = self._rules.core_edits
        width = self._rules.seed_words
        before, after = np.hsplit(
            self.read(self.flanks(x, x, *bounds[:2]), max_edits + width), 2
        )
        source = self.read(
            np.stack([y, bounds[3] - y]), max_edits + width, NO_SOURCE_WORD
        )
        is_equal = before[:max_edits, None] == after[:max_edits]
        lookbacks, pairs = np.nonzero(is_equal.any(axis=1))
        steps = is_equal[lookbacks, :, pairs].argmax(axis=1) + 1
        is_exact = np.logical_and.accumulate(after == source)[steps + width - 1, pairs]
        keys = np.unique(
            (pairs * (max_edits + 1) + steps)[
                is_exact & (lookbacks + steps <= max_edits)
            ]
        )
        return np.divmod(keys, max_edits + 1)

    def _grow(
        self, parts: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `extend`, but update `parts` in place and return only the masks."""
        rules, n_parts = self._rules, parts.shape[1]
        doc_flanks = self.flanks(*parts[:2], *bounds[:2])
        source_flanks = self.flanks(*parts[2:4], *bounds[2:])
        ends = self.ends(doc_flanks, source_flanks)
        left_sizes, right_sizes = np.hsplit(ends[0], 2)
        edit_counts = np.arange(rules.core_edits + 1, dtype=np.int32)[:, None]
        sizes = right_sizes + (parts[1] - parts[0])
        edits = edit_counts + parts[4]
        n_missing = rules.min_words - sizes
        slack = rules.error_percent * sizes - 100 * edits
        is_near_miss = (right_sizes >= 0) & (
            slack >= (100 - rules.error_percent) * n_missing.clip(1)
        )
        # For each right extension, get the reachable left extension length at every edit count.
        right, part = np.nonzero(
            (right_sizes >= 0) & (n_missing <= left_sizes.max(axis=0))
        )
        reach = left_sizes.take(part, axis=1)
        is_passage = reach >= n_missing[right, part].clip(0)
        is_passage &= (
            np.int64(rules.error_percent) * reach + slack[right, part]
            >= 100 * edit_counts
        )
        left, candidate = np.nonzero(is_passage)
        right, part = right[candidate], part[candidate]
        costs = 2 * (left + right) - left_sizes[left, part] - right_sizes[right, part]
        order = np.lexsort([left, left + right, costs, part])
        best = order[np.diff(part[order], prepend=-1) > 0]
        left = left[best]
        right = right[best]
        part = part[best]
        parts[0:3:2, part] -= ends[:, left, part]
        parts[1:4:2, part] += ends[:, right, part + n_parts]
        parts[4, part] += left + right
        return np.bincount(part, minlength=n_parts) > 0, is_near_miss.any(axis=0)

    def ends(self, doc_flanks: np.ndarray, source_flanks: np.ndarray) -> np.ndarray:
        """Vectorized `PassageRules.ends`: return lengths by [text, edits, lane], or -1 if none."""
        rules = self._rules
        lanes = np.arange(doc_flanks.shape[1])
        ends = np.full((2, rules.core_edits + 1, len(lanes)), -1, np.int32)
        ends[:, 0] = 0
        min_sizes = np.minimum(doc_flanks[1], source_flanks[1])
        lanes = lanes[min_sizes > 0]
        for depth in self._depths:
            if len(lanes) <= _SCALAR_LANE_THRESHOLD:
                break
            words = self.read(doc_flanks[:, lanes], depth)
            source = self.read(source_flanks[:, lanes], depth, NO_SOURCE_WORD)
            edits, ranks, is_active = _min_edits_to_match(
                words, source, rules.core_edits
            )
            is_active &= min_sizes[lanes] > depth - rules.core_edits
            suffix_min = np.where(is_active, 0, rules.core_edits + 1).astype(
                edits.dtype
            )
            is_end = np.empty(edits.shape, bool)
            for row, flags in zip(edits[::-1], is_end[::-1]):
                np.less(row, suffix_min, out=flags)
                np.minimum(row, suffix_min, out=suffix_min)
            cells = rows, columns = np.divmod(np.flatnonzero(is_end), len(lanes))
            ends[0, edits[cells], lanes[columns]] = rows + 1
            ends[1, edits[cells], lanes[columns]] = (
                rows + ranks[cells] - rules.core_edits
            )
            lanes = lanes[is_active]
        for lane in lanes.tolist():
            flanks = doc_flanks[:, lane], source_flanks[:, lane]
            texts = (
                self._both_ways[start : start + size].tolist() for start, size in flanks
            )
            for n_words, n_source, edits in rules.ends(*texts):
                ends[:, edits, lane] = n_words, n_source
        return ends


def _min_edits_to_match(
    words: np.ndarray, source: np.ndarray, max_edits: int
) -> tuple[np.ndarray, ...]:
    """Return, per word and lane, the minimum edits to reach a match and that diagonal's rank.

    Ranks start at 1 for diagonal `-max_edits`. Also returns a mask of lanes that might extend
    within `max_edits` given more words. The banded distance matrix is filled one antidiagonal at a
    time, since cells on an antidiagonal are independent.
    """
    (depth, n_lanes), dtype = words.shape, np.min_scalar_type(4 * max_edits + 4)
    # Store even and odd diagonals separately and reverse the words so every slice is contiguous.
    diagonals = [
        np.arange(-max_edits - 1 + parity, max_edits + 2, 2)[:, None]
        for parity in (0, 1)
    ]
    bands = [np.abs(d).astype(dtype).repeat(n_lanes, axis=1) for d in diagonals]
    ranks = [
        (d + max_edits + 1).astype(dtype).repeat(n_lanes, axis=1) for d in diagonals
    ]
    words, edits = words[::-1].copy(), np.full(words.shape, max_edits + 1, dtype)
    best_ranks = np.zeros_like(edits)
    gap_penalty = dtype.type(1)
    for step in range(2 * depth - max_edits - 1):
        radius = min(step, max_edits - (max_edits + step) % 2)
        start, (low, parity) = (step - radius) // 2, divmod(max_edits + 1 - radius, 2)
        rows = slice(depth - start - radius - 1, depth - start)
        band = slice(low, low + radius + 1)
        cells = bands[parity][band]
        min_edits = edits[rows]
        adjacent = bands[1 - parity][low + parity - 1 :]
        is_mismatch = (words[rows] != source[start : start + radius + 1]).view(np.uint8)
        match_costs = np.negative(is_mismatch, dtype=dtype)
        match_costs |= cells
        is_better = (match_costs < min_edits).view(np.uint8)
        np.maximum(
            best_ranks[rows], is_better * ranks[parity][band], out=best_ranks[rows]
        )
        np.minimum(min_edits, match_costs, out=min_edits)
        gap_costs = np.minimum(
            adjacent[: radius + 1], adjacent[1 : radius + 2], out=match_costs
        )
        gap_costs += gap_penalty
        cells += is_mismatch
        np.minimum(cells, gap_costs, out=cells)
        if step % 16 == 15 and min(costs.min() for costs in bands) > max_edits:
            break
    is_active = np.minimum(*(costs.min(axis=0) for costs in bands)) <= max_edits
    return edits[::-1], best_ranks[::-1], is_active
