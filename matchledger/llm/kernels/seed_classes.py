"""Cluster a corpus's seeds into classes of seeds that could be paired within a passage.

There is one seed per word, so one row per seed would be many times larger than the corpus. Seeds
are shuffled as packed records instead, with one row per bucket for every few megabytes of text.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa

from matchledger.llm.kernels.chaining import PassageRules
from matchledger.llm.kernels.hashing import GOLDEN_GAMMA, factorize, mix, sort_hashes
from matchledger.llm.kernels.ragged import Ragged, ranges
from matchledger.llm.kernels.text import (
    tokenize_normalized,
    normalize_code_points,
    split_batches,
)

# The first occurrences of a run's classes lie within one block of this many words.
BLOCK_WORDS = 64
_SEEDS_PER_BATCH = 2**19
_MAX_DUPLICATES_PER_BATCH = 32
# The bucket and `seed` are parts of the seed hash. `sequel` is the seed's context fingerprint,
# with one byte for each of the following words.
_SEED_DTYPE = np.dtype(
    [("seed", "<u2"), ("sequel", "<u8"), ("doc_id", "<i8"), ("x", "<i4")]
)
_MATCH_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("x", "<i4"),
        ("source_id", "<i8"),
        ("y", "<i4"),
        ("commonness", "i1"),
    ]
)


def deal_seeds(
    rules: PassageRules,
    n_buckets: int,
    wanted: range,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the seeds of whole texts and pack those in the `wanted` bucket range."""
    pending = []
    n_pending = 0
    width = rules.seed_words + rules.sequel_words
    for batch in split_batches(batches):
        words = tokenize_normalized(normalize_code_points(batch["text"])).hashes
        seeds, positions = rules.seeds(words)
        buckets = seeds.values.astype(np.uint32) % n_buckets
        is_selected = (buckets >= wanted.start) & (buckets < wanted.stop)
        is_selected &= positions <= (words.sizes - width).repeat(seeds.sizes)
        seeds = seeds.where(is_selected)
        positions = positions[is_selected]
        records = np.empty(len(positions), _SEED_DTYPE)
        records["seed"], records["x"] = seeds.values >> 48, positions
        seed_ends = (
            words.offsets[:-1].repeat(seeds.sizes) + positions + rules.seed_words
        )
        records["sequel"] = _fingerprint_next_words(
            words, seed_ends, words.offsets[1:].repeat(seeds.sizes)
        )
        records["doc_id"] = batch["doc_id"].to_numpy().repeat(seeds.sizes)
        pending.append((records, buckets[is_selected]))
        if (n_pending := n_pending + len(records)) >= _SEEDS_PER_BATCH:
            yield from _pack_seeds(*map(np.concatenate, zip(*pending)))
            pending, n_pending = [], 0
    if n_pending:
        yield from _pack_seeds(*map(np.concatenate, zip(*pending)))


def match_seeds(
    rules: PassageRules, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match seeds of multi-document classes to their class's first occurrence, packed by document.

    Input must be sorted by `bucket` and `is_spare`. Spare rows are streamed rather than buffered.
    """
    for (_, is_spare), chunks in _unpack_records(batches, _SEED_DTYPE):
        if not is_spare:
            chunks = [np.concatenate(list(chunks))]
            classes = _SeedClasses(rules, chunks[0])
        for records in chunks:
            matches = classes.matches(records, is_spare)
            yield from _pack_records(
                matches, mix(matches["doc_id"].astype(np.uint64)) % n_buckets
            )


def list_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge seed matches that are consecutive in both the document and the source into runs.

    Input must be sorted by `bucket`. Each run has the columns of its first seed, plus a `size`.
    """
    for _, chunks in _unpack_records(batches, _MATCH_DTYPE):
        matches = np.concatenate(list(chunks))
        diagonal_keys = [
            matches["y"] - matches["x"],
            matches["source_id"],
            matches["doc_id"],
        ]
        order = np.lexsort([matches["x"], *diagonal_keys])
        matches = matches.take(order)
        is_boundary = (np.diff(matches["x"]) > 1) | (
            np.diff(matches["y"] // BLOCK_WORDS) != 0
        )
        for values in diagonal_keys:
            is_boundary |= np.diff(values[order]) != 0
        starts = np.flatnonzero(np.append(True, is_boundary))
        runs = {name: matches[name][starts] for name in _MATCH_DTYPE.names}
        runs["commonness"] = np.maximum.reduceat(matches["commonness"], starts)
        runs["size"] = np.maximum.reduceat(matches["x"], starts) - runs["x"] + 1
        yield pa.record_batch(runs)


class _SeedClasses:
    """A bucket's seed classes. Equal seeds are linked if their contexts match within two words."""

    def __init__(self, rules: PassageRules, records: np.ndarray):
        order, hashes = sort_hashes(_marks(records))
        is_new = np.append(True, hashes[1:] != hashes[:-1])
        inverse = np.empty_like(order)
        self._marks, inverse[order] = hashes[is_new], is_new.cumsum() - 1
        seeds, contexts = np.empty((2, len(self._marks)), np.uint64)
        seeds[inverse], contexts[inverse] = records["seed"], records["sequel"]
        n_prefilter_words = min(rules.seed_words - 1, rules.sequel_words)
        is_candidate = np.zeros(len(seeds), bool)
        is_candidate[_find_seed_edges(seeds, contexts, n_prefilter_words, 1)] = True
        candidates = np.flatnonzero(is_candidate)
        self._labels = np.arange(len(seeds))
        edges = _find_seed_edges(
            seeds[candidates], contexts[candidates], rules.sequel_words, 2
        )
        self._labels[candidates] = candidates[
            _connected_components(len(candidates), *edges)
        ]
        self._own_labels = labels = self._labels[inverse]
        doc_ids = records["doc_id"].copy()
        positions = records["x"].copy()
        self._first_ids = self._least(labels, doc_ids)
        in_first_doc = doc_ids == self._first_ids[labels]
        self._first_places = self._least(labels[in_first_doc], positions[in_first_doc])
        self._n_later = np.bincount(labels[~in_first_doc], minlength=len(self._marks))

    def _least(self, labels: np.ndarray, values: np.ndarray) -> np.ndarray:
        minima = np.full(len(self._marks), np.iinfo(values.dtype).max, values.dtype)
        np.minimum.at(minima, labels, values)
        return minima

    def matches(self, records: np.ndarray, is_spare: bool) -> np.ndarray:
        labels = self._own_labels
        if is_spare:
            labels = self._labels[self._marks.searchsorted(_marks(records))]
        shared = np.flatnonzero(self._n_later[labels])
        labels = labels[shared]
        matches = np.empty(len(shared), _MATCH_DTYPE)
        matches["doc_id"], matches["x"] = (
            records["doc_id"][shared],
            records["x"][shared],
        )
        matches["source_id"], matches["y"] = (
            self._first_ids[labels],
            self._first_places[labels],
        )
        matches["commonness"] = np.log2(self._n_later[labels])
        return matches


def _fingerprint_next_words(
    words: Ragged, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Encode the eight words from each start as one byte each, zero-padded past the text's end."""
    codes = np.pad(words.values.astype(np.uint8), (0, 8))
    contexts = np.ndarray(len(codes) - 7, "<u8", codes, strides=(1,))[starts]
    excess_bits = (8 * np.maximum(starts + 8 - text_ends, 0)).astype(np.uint64)
    return contexts << excess_bits >> excess_bits


def _marks(records: np.ndarray) -> np.ndarray:
    return mix(records["sequel"]) + records["seed"] * GOLDEN_GAMMA


def _find_seed_edges(
    seeds: np.ndarray, contexts: np.ndarray, n_matching: int, n_edits: int
) -> np.ndarray:
    """Return edges linking equal seeds whose contexts match after `n_edits` word deletions each."""
    deletions = list(
        combinations(reversed(range(0, 8 * (n_matching + n_edits), 8)), n_edits)
    )
    n_partitions = len(seeds) * len(deletions) // _SEEDS_PER_BATCH + 1
    edges = []
    partition_ids = seeds % n_partitions
    for partition_id in range(n_partitions):
        indices = np.flatnonzero(partition_ids == partition_id)
        keys = np.tile(contexts[indices], (len(deletions), 1))
        for row, bit_offsets in zip(keys, deletions):
            for bit in bit_offsets:
                row[:] = (row >> bit >> 8 << bit) | (row & (2**bit - 1))
        keys = ((seeds[indices] << 48) | (keys & (256**n_matching - 1))).ravel()
        order, keys = sort_hashes(keys * GOLDEN_GAMMA)
        duplicates = np.flatnonzero(keys[1:] == keys[:-1])
        pairs = indices.take(order[np.stack([duplicates, duplicates + 1])], mode="wrap")
        edges.append(pairs[:, pairs[0] != pairs[1]])
    return np.hstack(edges)


def _connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((roots := labels[labels]) != labels).any():
            labels = roots
        left, right = labels[left], labels[right]
    return labels


def _pack_seeds(records: np.ndarray, buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack seeds. Excess (seed, context) duplicates are spare: clustering doesn't need them."""
    hashes = _marks(records) + buckets * GOLDEN_GAMMA
    slots = (hashes >> 46).view(np.int64)
    frequent = np.flatnonzero((np.bincount(slots) > _MAX_DUPLICATES_PER_BATCH)[slots])
    group_ids = factorize(hashes[frequent] + mix(buckets[frequent].astype(np.uint64)))[
        1
    ]
    sort_keys = records["x"][frequent], records["doc_id"][frequent], group_ids
    sizes = np.bincount(group_ids)
    ranks = ranges(0, sizes)
    is_spare = np.zeros(len(records), bool)
    is_excess = (ranks >= _MAX_DUPLICATES_PER_BATCH) & (ranks < sizes.repeat(sizes) - 1)
    is_spare[frequent[np.lexsort(sort_keys)]] = is_excess
    for flag in False, True:
        selected = np.flatnonzero(is_spare == flag)
        yield from _pack_records(records.take(selected), buckets[selected], flag)


def _pack_records(
    records: np.ndarray, buckets: np.ndarray, is_spare: bool = False
) -> Iterator[pa.RecordBatch]:
    """Serialize records into one row per bucket, byte-transposed for better compression."""
    if not len(records):
        return
    order = buckets.astype(np.min_scalar_type(buckets.max())).argsort(kind="stable")
    buckets = buckets[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    record_bytes = records.take(order).view(np.uint8).reshape(len(records), -1)
    bounds = pairwise([*starts.tolist(), len(records)])
    packed = pa.array(
        [record_bytes[start:end].T.tobytes() for start, end in bounds], pa.binary()
    )
    columns = buckets[starts], np.full(len(starts), is_spare), packed
    yield pa.record_batch(list(columns), ["bucket", "is_spare", "records"])


def _unpack_records(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[tuple[int, bool], Iterator[np.ndarray]]]:
    """Deserialize the records of each row, grouped by `bucket` and `is_spare`."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for key, group in groupby(rows, lambda row: row[:2]):
        planes = (
            np.frombuffer(row[2], np.uint8).reshape(dtype.itemsize, -1) for row in group
        )
        yield key, (plane.T.ravel().view(dtype) for plane in planes)
