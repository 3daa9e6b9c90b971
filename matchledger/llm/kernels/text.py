"""Convert Arrow strings to NumPy arrays of bytes, code points and words. Nulls count as empty."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchledger.llm.kernels.hashing import hash_spans
from matchledger.llm.kernels.ragged import Ragged, sizes_to_offsets

# Kernels use tens of bytes of memory per byte of text, so batches are sliced to this size.
SLICE_BYTES = 2**19
_LIST_ITEM_BYTES = 16
_FIRST_WIDE_CHARACTER = 0x1100


def iter_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text or list column at row boundaries into slices of roughly equal byte size."""
    if pa.types.is_nested(column.type):
        sizes = pc.list_value_length(column).fill_null(0).to_numpy() * _LIST_ITEM_BYTES
    else:
        sizes = pc.binary_length(column).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // slice_bytes)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(column)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones based on the byte size of the `text` column."""
    return (
        batch[part]
        for batch in batches
        for part in iter_slices(batch["text"], slice_bytes)
    )


def wrap_in_slices(
    kernel: Callable[..., pa.Array], slice_bytes: int
) -> Callable[..., pa.Array]:
    """Wrap a kernel to process its columns one slice at a time, sized by the first column."""

    def apply(*columns: pa.Array) -> pa.Array:
        parts = iter_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [kernel(*(column[part] for column in columns)) for part in parts]
        )

    return apply


def utf8_bytes(texts: pa.Array) -> Ragged:
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def utf8_to_strings(data: Ragged) -> pa.Array:
    """Convert UTF-8 bytes to Arrow strings; the inverse of `utf8_bytes`."""
    buffers = pa.py_buffer(data.offsets), pa.py_buffer(data.values)
    return pa.LargeStringArray.from_buffers(len(data), *buffers)


def code_points(texts: pa.Array) -> Ragged:
    codes = str(utf8_bytes(texts).values, "utf-8").encode("utf-32-le")
    sizes = pc.utf8_length(texts).fill_null(0).to_numpy()
    return Ragged(np.frombuffer(codes, "<u4"), sizes_to_offsets(sizes))


def _translate(codes: np.ndarray, map_char: Callable[[str], int]) -> np.ndarray:
    """Apply a per-character function to an array of code points using a lookup table."""
    counts = np.bincount(codes)
    lookup = np.zeros(len(counts), np.uint32)
    lookup[counts > 0] = [map_char(chr(code)) for code in np.flatnonzero(counts)]
    return lookup.take(codes)


def normalize_code_points(texts: pa.Array) -> Ragged:
    """Return lowercase code points, with 0 for anything but letters, combining marks and digits."""
    codes = code_points(texts)

    def normalize_char(character: str) -> int:
        return (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LMN"
            else 0
        )

    return codes.holding(_translate(codes.values, normalize_char))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class TextSpans:
    """Text spans, stored as start and end offsets into the flat array of all texts."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.starts, self.texts.offsets))

    @cached_property
    def hashes(self) -> Ragged:
        hashes = hash_spans(self.texts.values, self.starts, self.ends)
        return Ragged(hashes, sizes_to_offsets(self.counts))


def find_mask_spans(
    texts: Ragged, mask: np.ndarray, *split_points: np.ndarray
) -> TextSpans:
    """Return each text's maximal spans where `mask` is true, split further at `split_points`."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    is_boundary[np.concatenate([texts.offsets, *split_points])] = True
    padded = np.pad(mask, 1)
    before, after = padded[:-1], padded[1:]
    starts = np.flatnonzero(after & (is_boundary | ~before))
    ends = np.flatnonzero(before & (is_boundary | ~after))
    return TextSpans(texts, starts, ends)


def tokenize_on_whitespace(data: Ragged) -> TextSpans:
    """Split the output of `utf8_bytes` into words on whitespace, without normalization."""
    return find_mask_spans(data, ~is_whitespace(data.values))


def tokenize_normalized(codes: Ragged) -> TextSpans:
    """Split the output of `normalize_code_points` into words.

    Each wide East Asian character counts as a word, since those scripts don't use spaces.
    """
    candidates = np.flatnonzero(codes.values >= _FIRST_WIDE_CHARACTER)
    is_wide = _translate(
        codes.values[candidates], lambda c: unicodedata.east_asian_width(c) == "W"
    )
    wide_positions = candidates[is_wide > 0]
    return find_mask_spans(codes, codes.values != 0, wide_positions, wide_positions + 1)


def sliding_windows(symbols: Ragged, width: int) -> Ragged:
    """Return every window of `width` symbols that overlaps a row, zero-padded outside the row.

    The values are a 2-D view indexed by window. A row of n symbols has n + width - 1 windows.
    """
    padding = np.zeros(width - 1, symbols.values.dtype)
    padded = np.concatenate(
        [padding, *(part for row in symbols for part in (row, padding))]
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)
    return Ragged(windows, sizes_to_offsets(symbols.sizes + width - 1))
