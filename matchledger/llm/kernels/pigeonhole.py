"""Find approximate matches of test items in texts, within a word-level edit distance limit.

An item allowing k edits is split into k + 1 segments. Each edit affects at most one segment, so by
the pigeonhole principle any match within the limit contains an unchanged segment. Edit distance is
computed only around these exact hits.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from matchledger.llm.kernels.edits import closest_span
from matchledger.llm.kernels.hashing import hash_windows
from matchledger.llm.kernels.intervals import merged
from matchledger.llm.kernels.ragged import Ragged, ranges, to_struct_array
from matchledger.llm.kernels.text import tokenize_normalized, normalize_code_points

# Longer segments are indexed by a prefix of this many words to limit the number of passes.
_MAX_LOOKUP_WORDS = 8
_PREFILTER_BITS = 22


class PieceIndex:
    """An index of test item segments, sorted by hash."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, error_percent: int):
        self._item_ids = item_ids
        self._items = tokenize_normalized(normalize_code_points(texts)).hashes
        sizes = self._items.sizes
        self._budgets = sizes * error_percent // 100

        n_segments = np.where(sizes > 0, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(sizes)), n_segments)
        segment_idx = ranges(0, n_segments)
        starts = segment_idx * sizes[item_idx] // n_segments[item_idx]
        ends = (segment_idx + 1) * sizes[item_idx] // n_segments[item_idx]
        widths = np.minimum(ends - starts, _MAX_LOOKUP_WORDS)
        self._widths = np.unique(widths).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        for width in self._widths:
            windows = hash_windows(self._items, width)
            mask = widths == width
            hashes[mask] = windows.values[
                windows.offsets[item_idx[mask]] + starts[mask]
            ]

        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._item = item_idx[order]
        self._start = starts[order]
        # This prefilter rejects nearly all text windows without a binary search.
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[hashes >> (64 - _PREFILTER_BITS)] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text, return the best match of every item found within its edit limit."""
        code_points = normalize_code_points(texts)
        words = tokenize_normalized(code_points)
        rows = []
        for (text_idx, item_idx), candidate_starts in sorted(
            self._hits(words.hashes).items()
        ):
            bounds = words.hashes.offsets[text_idx : text_idx + 2].tolist()
            occurrences = self._verify(
                item_idx, words.hashes.values, candidate_starts, *bounds
            )
            if best := min(occurrences, default=None):
                rows.append((text_idx, item_idx, *best))
        text_idx, item_idx, edits, start, end = (
            np.array(rows, np.int64).reshape(-1, 5).T
        )
        matches = to_struct_array(
            item_id=self._item_ids.take(item_idx),
            edits=edits,
            start=words.starts[start] - code_points.offsets[text_idx],
            end=words.ends[end - 1] - code_points.offsets[text_idx],
        )
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), matches)

    def _hits(self, words: Ragged) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to the start positions implied by exact segment matches."""
        hits = defaultdict(set)
        for width in self._widths:
            windows = hash_windows(words, width)
            candidates = np.flatnonzero(
                self._sieve[windows.values >> (64 - _PREFILTER_BITS)]
            )
            left = np.searchsorted(self._hashes, windows.values[candidates], "left")
            right = np.searchsorted(self._hashes, windows.values[candidates], "right")
            text_indices = np.searchsorted(windows.offsets, candidates, "right") - 1
            positions = (
                candidates - windows.offsets[text_indices] + words.offsets[text_indices]
            )
            for text_idx, pos, low, high in np.c_[text_indices, positions, left, right][
                left < right
            ].tolist():
                for segment in range(low, high):
                    hits[text_idx, int(self._item[segment])].add(
                        pos - int(self._start[segment])
                    )
        return hits

    def _verify(
        self,
        item_idx: int,
        words: np.ndarray,
        candidate_starts: set[int],
        low: int,
        high: int,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (edits, start, end) for matches near `candidate_starts` in `words[low:high]`."""
        pattern = self._items.values[
            slice(*self._items.offsets[item_idx : item_idx + 2])
        ].tolist()
        max_edits = int(self._budgets[item_idx])
        max_len = len(pattern) + max_edits
        windows = (
            (max(pos - max_edits, low), min(pos + max_len, high))
            for pos in candidate_starts
        )
        for start, end in merged(windows):
            if span := closest_span(pattern, words[start:end].tolist(), max_edits):
                yield span[0], start + span[1], start + span[2]
