"""Shingling, min-max hash signatures (Ji et al., ICDM 2013), and exact Jaccard verification."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from matchledger.kernels.graphs import label_components
from matchledger.llm.kernels.hashing import GOLDEN_GAMMA, factorize, hash_windows, mix
from matchledger.llm.kernels.ragged import Ragged, sizes_to_offsets, to_struct_array
from matchledger.llm.kernels.text import tokenize_on_whitespace, utf8_bytes

_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Each text is ASCII-lowercased and represented as a set of 64-bit hashes of its shingles of
    `shingle_words` words. A shorter text has one shingle, and a text without words has none. Texts
    are linked if their Jaccard similarity is at least `percent` / 100. A pair with similarity s
    becomes a candidate with probability 1 - (1 - s ** band_rows) ** n_bands. With the defaults, the
    false negative rate is six in ten million at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 36
    band_rows: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.n_bands % 2:
            raise ValueError("percent must lie in 1..100, and n_bands must be even")

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, deduplicated shingle hashes of each text."""
        words = tokenize_on_whitespace(utf8_bytes(pc.ascii_lower(texts))).hashes
        pad_sizes = np.where(
            words.sizes > 0, np.maximum(self.shingle_words - words.sizes, 0), 0
        )
        padded_values = np.insert(
            words.values, np.repeat(words.offsets[1:], pad_sizes), 0
        )
        padded = Ragged(padded_values, sizes_to_offsets(words.sizes + pad_sizes))
        shingles = hash_windows(padded, self.shingle_words)
        for row in shingles:
            row.sort()
        is_first = np.ones(len(shingles.values) + 1, bool)
        is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.offsets] = True
        return shingles.where(is_first[:-1])

    def listed_sets(self, texts: pa.Array) -> pa.Array:
        sets = self.sets(texts)
        return sets.holding(sets.values.view(np.int64)).to_arrow()

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one signature column per set: its minima under all permutations, then its maxima.

        Each permutation yields two values, so half as many are needed as for plain MinHash. The two
        values are negatively correlated, which lowers the variance. This ordering also puts them in
        different bands, where the correlation reduces false negatives instead of increasing them.
        """
        n_permutations = self.n_bands * self.band_rows // 2
        seeds = mix(np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        factors = (seeds | 1).astype(np.uint32)
        shifts = (seeds >> 32).astype(np.uint32)
        elements = sets.values.astype(np.uint32)
        is_nonempty = sets.sizes > 0
        starts = sets.offsets[:-1][is_nonempty]
        extrema = np.zeros((2, n_permutations, len(sets)), np.uint32)
        for i, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
            permuted = elements * factor + shift
            extrema[0, i, is_nonempty] = np.minimum.reduceat(permuted, starts)
            extrema[1, i, is_nonempty] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * n_permutations, len(sets))

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, shingle set digest, and LSH bucket for every band."""
        sets = self.sets(texts)
        bands = self.signatures(sets).reshape(self.n_bands, self.band_rows, len(sets))
        buckets = np.arange(self.n_bands, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        for row in range(self.band_rows):
            buckets = mix(buckets + bands[:, row])
        text_buckets = Ragged(
            buckets.T.ravel().view(np.int64), np.arange(len(sets) + 1) * self.n_bands
        )
        digests = pa.array([xxh3_128_digest(row) for row in sets], pa.binary())
        return to_struct_array(
            n_shingles=sets.sizes, digest=digests, buckets=text_buckets.to_arrow()
        )

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Compare each `text` marked `is_probe` with all texts in a tile by exact Jaccard similarity.

        Returns edges (`a`, `b`) between `component` IDs. The edges preserve the connectivity of
        the matches found, and never outnumber the texts.
        """
        sets = self.sets(tile["text"].combine_chunks())
        probes = np.flatnonzero(tile["is_probe"])
        components = tile["component"].to_numpy()
        overlaps = _count_intersections(sets, probes)
        unions = sets.sizes[probes, None] + sets.sizes - overlaps
        is_cross_component = components[probes, None] != components
        probe, match = np.nonzero(
            is_cross_component
            & (overlaps > 0)
            & (100 * overlaps >= self.percent * unions)
        )
        edges = {"a": components[probes[probe]], "b": components[match]}
        if len(probe) > len(sets):
            labels = label_components(pd.DataFrame(edges))
            edges = {"a": labels.node, "b": labels.component}
        return pa.table(edges)


def _count_intersections(sets: Ragged, probes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each probe with each set using binary matrix products."""
    codes = factorize(sets.values)[1]
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = sets.owners()[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    n_columns = int(is_shared.sum())
    chunk_width = max(min(_MATRIX_CELLS // len(sets), n_columns), 1)
    overlaps = np.zeros((len(probes), len(sets)), np.int64)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        matrix = np.zeros((len(sets), chunk_width), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrix[probes] @ matrix.T).astype(np.int64)
    return overlaps
