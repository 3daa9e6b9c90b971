"""Vectorized 64-bit hashing of spans and windows, deterministic across machines."""

import numpy as np
import pyarrow as pa

from matchledger.llm.kernels.ragged import Ragged, sizes_to_offsets, ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]` in 8-byte blocks. Spans must be non-empty."""
    sizes = (ends - starts) * data.itemsize
    n_blocks = (sizes + 7) >> 3
    offsets = sizes_to_offsets(n_blocks)
    byte_offsets = ranges(0, n_blocks) << 3
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    unaligned_view = np.ndarray(data.nbytes + 1, "<u8", padded, strides=(1,))
    blocks = unaligned_view[np.repeat(starts * data.itemsize, n_blocks) + byte_offsets]
    # The last block may read past the end of its span, so shift out the extra bytes.
    blocks[offsets[1:] - 1] <<= ((-sizes & 7) << 3).view(np.uint64)
    prefix_sums = np.cumsum(mix(blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA))[
        offsets[1:] - 1
    ]
    return mix(np.diff(prefix_sums, prepend=np.uint64(0)) + sizes.view(np.uint64))


def hash_windows(words: Ragged, width: int) -> Ragged:
    """Hash every sliding window of `width` word hashes within each row, preserving order."""
    n_windows = max(len(words.values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for step in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += words.values[step : step + n_windows]
    sizes = np.maximum(words.sizes - width + 1, 0)
    return Ragged(
        mix(hashes[ranges(words.offsets[:-1], sizes)]), sizes_to_offsets(sizes)
    )


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted hashes. Much faster than `argsort`.

    Each index is packed into the low bits of its hash before a plain sort. In the rare case that
    the overwritten bits affect the order, a stable `argsort` corrects it.
    """
    mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[sorted_hashes.argsort(kind="stable")]
        sorted_hashes = hashes[order]
    return order, sorted_hashes


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode keys, returning each distinct key's first index and every key's code."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    # Codes are assigned in order of appearance, so each first occurrence raises the running maximum.
    first_indices = np.flatnonzero(
        np.diff(np.maximum.accumulate(codes), prepend=np.int32(-1))
    )
    return first_indices, codes


def factorize_rows(keys: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Like `factorize`, but treat equal hashes in different rows as distinct."""
    salts = mix(np.arange(len(keys), dtype=np.uint64))
    return factorize(keys.values + np.repeat(salts, keys.sizes))


def find_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys in a sorted array, returning a membership mask and each match's first index."""
    indices = np.searchsorted(table, keys)
    found = (
        table.take(indices, mode="clip") == keys
        if len(table)
        else np.zeros(len(keys), bool)
    )
    return found, indices[found]
