"""Count character n-grams and sum their weights using sorted hash arrays.

Texts are treated as separated by order - 1 U+0000 characters, which mark both start and end.
An n-gram's key is a hash of its model and its characters. Processing is fastest when rows are
sorted by model, because each batch then has fewer distinct n-grams.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchledger.llm.kernels.hashing import (
    GOLDEN_GAMMA,
    factorize,
    factorize_rows,
    find_sorted,
)
from matchledger.llm.kernels.ragged import Ragged, sizes_to_offsets, to_struct_array
from matchledger.llm.kernels.text import (
    code_points,
    split_batches,
    sliding_windows,
    utf8_to_strings,
)

# A task merges its buffered counts above this limit, and flushes if still above half the limit.
_MAX_HELD_GRAMS = 2**18
_NGRAMS_PER_BATCH = 2**16


def _suffix_keys(models: np.ndarray, ngrams: np.ndarray, length: int) -> np.ndarray:
    """Compute the hash key of the last `length` characters of each n-gram."""
    keys = models.astype(np.uint64)
    for characters in ngrams.T[::-1][:length]:
        keys *= GOLDEN_GAMMA
        keys += characters
    return keys.view(np.int64)


def gram_keys(ngrams: pa.Array, models: pa.Array) -> pa.Array:
    """Compute the hash key of each n-gram, given as a string of any length."""
    characters = code_points(ngrams)
    keys = models.to_numpy().astype(np.uint64)
    for offset in range(1, characters.sizes.max(initial=0) + 1):
        mask = characters.sizes >= offset
        keys[mask] = (
            keys[mask] * GOLDEN_GAMMA
            + characters.values[characters.offsets[1:][mask] - offset]
        )
    return pa.array(keys.view(np.int64))


class _Counts(NamedTuple):
    models: np.ndarray
    grams: np.ndarray
    counts: np.ndarray

    def numbered(self) -> tuple["_Counts", np.ndarray]:
        """Sum counts by (model, n-gram), and return the totals and each input row's group index."""
        first_indices, codes = factorize(
            _suffix_keys(self.models, self.grams, self.grams.shape[1])
        )
        totals = np.bincount(codes, self.counts).astype(np.int64)
        return (
            _Counts(self.models[first_indices], self.grams[first_indices], totals),
            codes,
        )

    def to_batches(self) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(self.counts), _NGRAMS_PER_BATCH):
            models, ngrams, counts = (
                column[start : start + _NGRAMS_PER_BATCH] for column in self
            )
            data = np.frombuffer(
                ngrams.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            starts = np.flatnonzero((data & 0xC0) != 0x80)[:: ngrams.shape[1]]
            strings = utf8_to_strings(Ragged(data, np.append(starts, len(data)))).cast(
                pa.string()
            )
            yield pa.record_batch(
                {"model": models, "gram": strings, "frequency": counts}
            )


def _factorize_ngrams(
    texts: pa.Array, models: pa.Array, order: int
) -> tuple[_Counts, Ragged]:
    """Return the distinct n-grams and each text encoded as a row of indices into them."""
    windows = sliding_windows(code_points(texts), order)
    window_models = np.repeat(models.to_numpy(), windows.sizes)
    distinct, codes = _Counts(
        window_models, windows.values, np.ones(len(window_models))
    ).numbered()
    return distinct, windows.holding(codes)


def count_grams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts for a partition of (`model`, `text`) rows."""

    def merge(partials: list[_Counts]) -> _Counts:
        return _Counts(*map(np.concatenate, zip(*partials, strict=True))).numbered()[0]

    buffer: list[_Counts] = []
    for batch in split_batches(batches):
        buffer.append(_factorize_ngrams(batch["text"], batch["model"], order)[0])
        if sum(len(partial.counts) for partial in buffer) > _MAX_HELD_GRAMS:
            buffer = [merge(buffer)]
            if len(buffer[0].counts) > _MAX_HELD_GRAMS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge(buffer).to_batches()


@dataclass(frozen=True)
class WeightArrays:
    """Sorted `keys` and their `weights`: all n-grams if `is_complete`, else the most frequent."""

    order: int
    keys: np.ndarray
    weights: np.ndarray
    is_complete: bool

    def score(self, texts: pa.Array, models: pa.Array) -> pa.Array:
        """Return each text's sum of resolved weights (`known`) and unresolved keys (`elsewhere`)."""
        distinct, codes = _factorize_ngrams(texts, models, self.order)
        keys = np.empty((self.order + 1, len(distinct.grams)), np.int64)
        weights = np.zeros(len(distinct.grams))
        is_found = np.empty(keys.shape, bool)
        for length in range(self.order + 1):
            keys[length] = _suffix_keys(distinct.models, distinct.grams, length)
            suffix_weights, is_found[length] = self._look_up(keys[length])
            weights += suffix_weights
        return to_struct_array(
            known=codes.holding(weights[codes.values]).sums(),
            elsewhere=_count_unresolved_keys(
                keys.T, ~(is_found.T | self.is_complete), codes
            ),
        )

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's weight (0 if missing) and whether it was found."""
        first_indices, codes = factorize(keys)
        # Probe in sorted order to improve CPU cache locality for the binary searches.
        order = np.argsort(keys[first_indices])
        is_hit, rows = find_sorted(self.keys, keys[first_indices[order]])
        weights = np.zeros(len(first_indices))
        is_found = np.zeros(len(first_indices), bool)
        weights[order[is_hit]], is_found[order] = self.weights[rows], is_hit
        return weights[codes], is_found[codes]


def _count_unresolved_keys(
    keys: np.ndarray, is_unresolved: np.ndarray, places: Ragged
) -> pa.Array:
    """Return each text's distinct unresolved keys with their occurrence counts (`times`)."""
    ngram_keys = Ragged(
        keys[is_unresolved].view(np.uint64), sizes_to_offsets(is_unresolved.sum(axis=1))
    )
    places = places.where((ngram_keys.sizes > 0)[places.values])
    occurrence_keys = ngram_keys.take(places.values)
    text_keys = Ragged(occurrence_keys.values, occurrence_keys.offsets[places.offsets])
    first_indices, codes = factorize_rows(text_keys)
    entries = to_struct_array(
        key=text_keys.values[first_indices].view(np.int64), times=np.bincount(codes)
    )
    return Ragged(entries, np.searchsorted(first_indices, text_keys.offsets)).to_arrow()
