"""Seed-chain-align search for near-duplicate passages between two word sequences.

Throughout, `x` is a word position in a document and `y` is a word position in its source.
"""

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from matchledger.llm.kernels.edits import edit_distance
from matchledger.llm.kernels.hashing import hash_windows
from matchledger.llm.kernels.intervals import merged
from matchledger.llm.kernels.ragged import Ragged, ranges

Anchor = tuple[int, int]
_WORDS_PER_STRIDE = 16


class Passage(NamedTuple):
    """An alignment of document words [x, x_end) to source words [y, y_end) with `edits` edits."""

    x: int
    x_end: int
    y: int
    y_end: int
    edits: int


class MaxFenwickTree:
    """Fenwick tree for prefix-maximum queries. Stored values can only increase."""

    def __init__(self, size: int, nothing):
        self._nodes = [nothing] * (size + 1)
        self._nothing = nothing

    def offer(self, index: int, value) -> None:
        nodes, node = self._nodes, index + 1
        while node < len(nodes) and nodes[node] < value:
            nodes[node] = value
            node += node & -node

    def greatest_up_to(self, index: int):
        nodes = self._nodes
        node = index + 1
        prefix_max = self._nothing
        while node:
            if prefix_max < nodes[node]:
                prefix_max = nodes[node]
            node &= node - 1
        return prefix_max


@dataclass(frozen=True)
class PassageRules:
    """Match thresholds and search routines for near-duplicate passages.

    A passage has at least `min_words` words and an edit rate of at most `error_percent`. Its first
    and last words must match the source. A seed is a minimizer: the `seed_words`-gram with the
    smallest hash among `window` consecutive n-grams, so texts sharing `seed_words + window - 1`
    consecutive words always share a seed. Ten edits in 50 words may leave no exact match longer
    than four words, so by default every 4-gram is a seed. A chain skips at most `max_gap` words
    between seeds, and is aligned across gaps of up to `max_gap_edits` edits.
    """

    min_words: int = 50
    error_percent: int = 20
    seed_words: int = 4
    window: int = 1
    max_gap: int = 64
    max_gap_edits: int = 16

    def __post_init__(self):
        if self.min_words < self.seed_words + self.window - 1:
            raise ValueError(
                "a passage of min_words might hold no seed; narrow the window"
            )
        if not 0 < self.window <= 32:
            raise ValueError("window must lie in 1..32")
        if not 0 <= self.error_percent < 100:
            raise ValueError("error_percent must lie in 0..99")

    @cached_property
    def core_sizes(self) -> range:
        """Possible lengths of a core, i.e. a minimal passage. Every passage contains a core.

        Splitting a passage at an unedited word at least `min_words` from both ends leaves one half
        within the error rate. Every word that far inside a core must therefore be an edit.
        """
        max_size = 200 * (self.min_words - 1) // (100 - self.error_percent)
        return range(self.min_words, max(max_size, self.min_words) + 1)

    @cached_property
    def core_edits(self) -> int:
        return self.core_sizes[-1] * self.error_percent // 100

    @cached_property
    def margin(self) -> int:
        """Maximum number of words a core can extend beyond one of its seeds, in either text."""
        return self.core_sizes[-1] + self.core_edits - self.seed_words

    def least_intact(self, width: int, size: int) -> int:
        """Return a lower bound on the `width`-grams a `size`-word passage shares with its source."""
        return size - width + 1 - width * (size * self.error_percent // 100)

    @cached_property
    def least_words(self) -> int:
        return self.least_intact(1, self.min_words)

    @cached_property
    def sequel_words(self) -> int:
        """Number of matching words that follow each quorum seed, allowing up to two edits between.

        An exact run without a seed has at most `seed_words - 1` words. A longer run adds no surplus
        over that limit if its average with the next one or two runs is within it. A core always
        has a surplus, and at most `sequel_words` of it can be in a final run with no continuation.
        """
        min_seeds = min(
            self.least_intact(self.seed_words, size) for size in self.core_sizes
        )
        return (
            max(min(2 * (self.seed_words - 1), min_seeds - 1, 6), 0)
            if self.window == 1
            else 0
        )

    @cached_property
    def quorum(self) -> tuple[int, int]:
        """(count, span) such that every core has `count` matching seeds within `span` words.

        Only seeds followed by `sequel_words` matching words are counted.
        """
        width = self.seed_words + self.window - 1
        seed_counts = {
            size: self.least_intact(width, size) // self.window - self.sequel_words
            for size in self.core_sizes
        }
        if (min_seeds := min(seed_counts.values())) <= 1:
            return 1, 0
        return min_seeds, max(
            (size - self.seed_words) // ((n - 1) // (min_seeds - 1))
            for size, n in seed_counts.items()
        )

    def seeds(self, words: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the seed hashes of each text and their positions within it."""
        ngrams = hash_windows(words, self.seed_words)
        positions = ranges(0, ngrams.sizes)
        is_full_window = positions + self.window <= np.repeat(
            ngrams.sizes, ngrams.sizes
        )
        minima = sliding_reduce(
            np.minimum, np.pad(ngrams.values, (0, self.window - 1)), self.window
        )
        # An n-gram is a minimizer if its hash equals the largest minimum of the windows covering it.
        padded_minima = np.pad(minima * is_full_window, (self.window - 1, 0))
        is_seed = ngrams.values == sliding_reduce(
            np.maximum, padded_minima, self.window
        )
        return ngrams.where(is_seed), positions[is_seed]

    def chains_by_source(
        self, runs: Iterable[tuple[int, int, int, int]]
    ) -> Iterator[tuple[int, list[Anchor]]]:
        """Group a document's runs of matched seeds (x, source, y, size) by source and chain them.

        Short chains are dropped, as most are chance matches or boilerplate. Their seeds fall back
        to `open_seeds` and the search over all documents containing them, including this source.
        """
        anchors_by_source = defaultdict(set)
        step = max(self.max_gap // 8, 1)
        min_span = self.least_words - self.seed_words - self.sequel_words
        for x, source, y, size in runs:
            anchors_by_source[source].update(
                (x + n, y + n) for n in (*range(0, size, step), size - 1)
            )
        for source, anchors in anchors_by_source.items():
            if max(anchors)[0] - min(anchors)[0] >= min_span:
                for chain in self.chains(sorted(anchors)):
                    if chain[-1][0] - chain[0][0] >= min_span:
                        yield source, chain

    def best_chains_to(self, anchors: Sequence[Anchor]) -> tuple[list[int], list[int]]:
        """Return the score and predecessor index of the best chain ending at each sorted anchor.

        Each anchor scores `2 * max_gap`, and each word skipped in either text costs 1. This penalty
        splits into one term per endpoint, so the best predecessor is a prefix maximum over `y`.
        """
        y_ranks = {y: rank for rank, y in enumerate(sorted({y for _, y in anchors}))}
        tree = MaxFenwickTree(len(y_ranks), nothing=(0, -1))
        scores, predecessors = [], []
        for index, (x, y) in enumerate(anchors):
            prefix_max, best_index = tree.greatest_up_to(y_ranks[y])
            base_score = max(prefix_max - x - y, 0)
            scores.append(base_score + 2 * self.max_gap)
            predecessors.append(best_index if base_score else -1)
            tree.offer(y_ranks[y], (scores[-1] + x + y, index))
        return scores, predecessors

    def chains(self, anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
        """Partition sorted anchors into disjoint collinear chains, highest score first."""
        gap, pairs = self.max_gap, pairwise(anchors)
        if anchors and all(
            x1 - x0 < gap and 0 <= y1 - y0 < gap for (x0, y0), (x1, y1) in pairs
        ):
            # Fast path: each anchor's best predecessor is the previous anchor.
            yield list(anchors)
            return
        scores, predecessors = self.best_chains_to(anchors)
        unused = set(range(len(anchors)))
        for index in sorted(unused, key=scores.__getitem__, reverse=True):
            chain = []
            while index in unused and (
                not chain or self._is_near(anchors[index], chain[-1])
            ):
                unused.remove(index)
                chain.append(anchors[index])
                index = predecessors[index]
            if chain:
                yield chain[::-1]

    def _is_near(self, earlier: Anchor, later: Anchor) -> bool:
        return max(later[0] - earlier[0], later[1] - earlier[1]) <= self.max_gap

    def open_seeds(
        self,
        positions: np.ndarray,
        frequencies: np.ndarray,
        passages: Iterable[tuple[int, int]],
    ) -> Iterator[int]:
        """Yield indices of uncovered seeds for which every containing document must be searched.

        `positions` holds the sorted positions of seeds that also occur in earlier documents. A
        source contains every seed of a quorum, so looking up the rarest uncovered one is enough.
        """
        min_seeds, span = self.quorum
        is_uncovered = np.ones(len(positions), bool)
        for covered in self._seeds_within(positions, passages):
            is_uncovered[covered.start : covered.stop] = False
        if min_seeds == 1:
            yield from np.flatnonzero(is_uncovered).tolist()
            return
        ranks = np.lexsort((frequencies, ~is_uncovered)).argsort()
        lows, highs = np.searchsorted(
            positions, [positions - span, positions + span + 1]
        )
        for index in np.flatnonzero(
            is_uncovered & (highs - lows >= min_seeds)
        ).tolist():
            nearby, position = slice(lows[index], highs[index]), int(positions[index])
            candidates = positions[nearby][ranks[nearby] >= ranks[index]].tolist()
            windows = zip(candidates, candidates[min_seeds - 1 :])
            if any(
                last - first <= span and first <= position <= last
                for first, last in windows
            ):
                yield index

    def edge_seeds(
        self, positions: np.ndarray, passages: Iterable[tuple[int, int]], n_words: int
    ) -> Iterator[int]:
        """Yield indices of seeds at passage boundaries, where other sources may extend the match."""
        passages = merged(passages)
        for (start, end), covered in zip(
            passages, self._seeds_within(positions, passages)
        ):
            yield from covered[: self.seed_words] if start > 0 else ()
            yield from covered[-self.seed_words :] if end < n_words else ()

    def _seeds_within(
        self, positions: np.ndarray, passages: Iterable[tuple[int, int]]
    ) -> list[range]:
        bounds = ((start, end - self.seed_words + 1) for start, end in merged(passages))
        return [range(*positions.searchsorted(pair)) for pair in bounds]

    def doubtful_stretches(
        self, positions: np.ndarray, passages: Iterable[tuple[int, int]]
    ) -> dict[int, int]:
        """Find candidate exact-duplicate spans of `min_words` words not contained in the passages.

        `positions` holds the sorted positions of seeds that also occur in earlier documents. In
        every occurrence of a duplicate span, each window with room for `sequel_words` more words
        contains such a seed. The result maps the index of each seed in a candidate's first window
        to a bitmask, where bit n is set if a candidate starts n words before the seed.
        """
        n_windows = (
            self.min_words - self.seed_words - self.sequel_words - self.window + 2
        )
        if len(positions) * self.window < n_windows:
            return {}
        is_candidate = np.zeros(positions[-1] + 1, bool)
        for run in np.split(
            positions, np.flatnonzero(np.diff(positions) > self.window) + 1
        ):
            is_candidate[
                max(run[0] - self.window + 1, 0) : max(run[-1] - n_windows + 2, 0)
            ] = True
        for start, end in merged(passages):
            is_candidate[start : end - self.min_words + 1] = False
        starts = np.flatnonzero(is_candidate).tolist()
        offset_masks = defaultdict(int)
        for index, x in enumerate(positions.tolist() if starts else ()):
            for start in starts[bisect(starts, x - self.window) : bisect(starts, x)]:
                offset_masks[index] |= 1 << (x - start)
        return offset_masks

    def parts_along(
        self, words: Sequence[int], source: Sequence[int], chain: Iterable[Anchor]
    ) -> tuple[list[Passage], list[Anchor]]:
        """Return a chain's exact runs, merged across low-cost gaps, and its non-redundant seeds."""
        parts: list[Passage] = []
        seeds = []
        for x, y in chain:
            is_covered = parts and x + self.seed_words <= parts[-1].x_end
            if not is_covered or y - x != parts[-1].y_end - parts[-1].x_end:
                seeds.append((x, y))
            if is_covered:
                continue
            n_after = _count_matching_words(words, source, x, y, 1)
            if n_after >= self.seed_words:
                n_before = _count_matching_words(words, source, x - 1, y - 1, -1)
                run = Passage(x - n_before, x + n_after, y - n_before, y + n_after, 0)
                if parts and (joined := self._bridge(words, source, parts[-1], run)):
                    parts[-1] = joined
                else:
                    parts.append(run)
        return parts, seeds

    def passage_through(
        self, words: list, source: list, x: int, y: int
    ) -> Passage | None:
        """Extend the seeds at `x` and `y` into a passage. Succeeds if any core aligns them."""
        x_end = x + self.seed_words
        y_end = y + self.seed_words
        if x_end > len(words) or words[x:x_end] != source[y:y_end]:
            return None
        return self.extend(words, source, Passage(x, x_end, y, y_end, 0))

    def _bridge(
        self, words: Sequence[int], source: Sequence[int], left: Passage, run: Passage
    ) -> Passage | None:
        overlap = max(left.x_end - run.x, left.y_end - run.y, 0)
        if overlap >= run.x_end - run.x:
            return None
        x, y = run.x + overlap, run.y + overlap
        gap_edits = edit_distance(words[left.x_end : x], source[left.y_end : y])
        edits = left.edits + gap_edits
        if gap_edits > self.max_gap_edits or 100 * edits > self.error_percent * (
            run.x_end - left.x
        ):
            return None
        return Passage(left.x, run.x_end, left.y, run.y_end, edits)

    def extend(self, words: list, source: list, part: Passage) -> Passage | None:
        """Extend a partial alignment to the passage maximizing unedited words minus edits, if any."""
        left_ends = self.ends(words[: part.x][::-1], source[: part.y][::-1])
        right_ends = self.ends(words[part.x_end :], source[part.y_end :])
        passages = []
        for left, right in product(left_ends, right_ends):
            x, x_end = part.x - left[0], part.x_end + right[0]
            edits = part.edits + left[2] + right[2]
            if x_end - x >= self.min_words and 100 * edits <= self.error_percent * (
                x_end - x
            ):
                passages.append(
                    Passage(x, x_end, part.y - left[1], part.y_end + right[1], edits)
                )
        return min(
            passages,
            key=lambda p: (2 * p.edits - (p.x_end - p.x), p.edits),
            default=None,
        )

    def ends(self, words: list, source: list) -> list[tuple[int, ...]]:
        """Return (document length, source length, edits) for prefix alignments ending in a match.

        For each edit count up to `core_edits`, every diagonal is extended as far as it matches.
        An endpoint is kept only if no other reaches as far with as few edits.
        """
        n_words = len(words)
        n_source = len(source)
        n_exact = _count_matching_words(words, source, 0, 0, 1)
        # Negative diagonals index from the end of `wavefront`.
        ends = [(n_exact, n_exact, 0)]
        wavefront = [n_exact] + [-1] * (2 * self.core_edits + 2)
        for edits in range(1, self.core_edits + 1):
            if (farthest := ends[-1][0]) == n_words:
                break
            best, lower_x = None, -1
            for diagonal in range(-min(edits, n_words), min(edits, n_source) + 1):
                prev_x = wavefront[diagonal]
                upper_x = wavefront[diagonal + 1]
                limit = (
                    n_words if n_words + diagonal < n_source else n_source - diagonal
                )
                x = prev_x + 1 if prev_x > upper_x else upper_x + 1
                if x < lower_x:
                    x = lower_x
                if x > limit:
                    x = limit
                while x < limit and words[x] == source[x + diagonal]:
                    x += 1
                wavefront[diagonal], lower_x = x, prev_x
                while x > prev_x and x > farthest and x > -diagonal:
                    if words[x - 1] == source[x - 1 + diagonal]:
                        farthest, best = x, (x, x + diagonal, edits)
                    x -= 1
            if best:
                ends.append(best)
        return ends


def _count_matching_words(
    words: Sequence[int], source: Sequence[int], x: int, y: int, step: int
) -> int:
    """Count consecutive matching words from (x, y), forwards (step 1) or backwards (step -1)."""
    limit = min(len(words) - x, len(source) - y) if step > 0 else min(x, y) + 1
    n_matched = 0
    while step > 0 and (end := n_matched + _WORDS_PER_STRIDE) <= limit:
        if words[x + n_matched : x + end] != source[y + n_matched : y + end]:
            break
        n_matched = end
    for count in range(n_matched, limit):
        if words[x + step * count] != source[y + step * count]:
            return count
    return max(limit, 0)


def sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute a sliding-window minimum or maximum by repeatedly doubling the window width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values
