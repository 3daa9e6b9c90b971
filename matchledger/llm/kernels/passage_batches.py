"""Passage search stages, implemented as transformations of Arrow columns."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from matchledger.llm.kernels.alignment import align
from matchledger.llm.kernels.chaining import Passage, PassageRules
from matchledger.llm.kernels.hashing import factorize_rows, hash_windows
from matchledger.llm.kernels.intervals import merged
from matchledger.llm.kernels.ragged import (
    Ragged,
    sizes_to_offsets,
    ranges,
    to_struct_array,
)
from matchledger.llm.kernels.text import (
    tokenize_normalized,
    normalize_code_points,
    split_batches,
)
from matchledger.llm.kernels.tiles import Region, Tile

# Alignment represents each word by four bytes of its hash.
WORD_BYTES = 4
# Small tiles are buffered until they total this many words, then searched as one batch.
_WORDS_PER_SEARCH = 2**21
_ANCHORS_TYPE = pa.list_(pa.struct([("x", pa.int32()), ("y", pa.int32())]))
_CHAINS_TYPE = pa.list_(
    pa.struct([("source_id", pa.int64()), ("anchors", _ANCHORS_TYPE)])
)
_PASSAGES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Passage._fields]))
_FIRST_OCCURRENCE_FIELDS = [("source_id", pa.int64()), ("y", pa.int32())]
_REQUESTS_TYPE = pa.list_(pa.struct([*_FIRST_OCCURRENCE_FIELDS, ("leads", pa.int64())]))
_POSITIONS_TYPE = pa.list_(pa.struct([("x", pa.int32()), *_FIRST_OCCURRENCE_FIELDS]))
_SEED_HIT_FIELDS = "doc_id", "text_hash", "place", "source_id", *Passage._fields
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _iter_struct_tuples(lists: pa.ListArray) -> Iterator[Iterator[tuple[int, ...]]]:
    """Yield each list's integer structs as tuples, treating null lists as empty."""
    fields = [field.to_numpy() for field in lists.flatten().flatten()]
    for start, end in pairwise(
        sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()).tolist()
    ):
        yield zip(
            *[field[start:end].tolist() for field in fields if start < end], strict=True
        )


def _build_seed_rows(
    batch: pa.RecordBatch, seeds: Ragged, positions: np.ndarray
) -> pa.RecordBatch:
    """Explode seeds into rows, flagging each seed's first occurrence in its document."""
    is_first = np.zeros(len(positions), bool)
    is_first[factorize_rows(seeds)[0]] = True
    doc_keys = batch.select(["doc_id", "text_hash"]).take(seeds.owners())
    columns = seeds.values.view(np.int64), positions.astype(np.int32), is_first
    return pa.record_batch(
        [*doc_keys, *columns], [*doc_keys.schema.names, "seed", "x", "is_first"]
    )


def _expand_seed_runs(runs: pa.ListArray) -> Iterator[np.ndarray]:
    """Expand each list of runs into (x, source_id, y, commonness) rows, sorted by x."""
    x, source_ids, y, sizes, commonness = (
        field.to_numpy() for field in runs.flatten().flatten()
    )
    columns = (
        ranges(x, sizes),
        source_ids.repeat(sizes),
        ranges(y, sizes),
        commonness.repeat(sizes),
    )
    offsets = sizes_to_offsets(sizes)[sizes_to_offsets(runs.value_lengths().to_numpy())]
    for seeds in Ragged(np.column_stack(columns), offsets):
        yield seeds[seeds[:, 0].argsort(kind="stable")]


def list_stretches(
    rules: PassageRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row for each full `min_words` window in `requests`, with its hash as `seed`.

    A request is a position and a bitmask. Bit n selects the window starting n words earlier.
    """
    for batch in split_batches(batches):
        windows = hash_windows(
            tokenize_normalized(normalize_code_points(batch["text"])).hashes,
            rules.min_words,
        )
        positions, bitmasks = (
            field.to_numpy() for field in batch["requests"].flatten().flatten()
        )
        request_idx, lookback = np.nonzero(bitmasks[:, None] >> np.arange(64) & 1)
        row_idx = np.repeat(np.arange(len(batch)), batch["requests"].value_lengths())[
            request_idx
        ]
        starts = positions[request_idx] - lookback
        in_bounds = (starts >= 0) & (starts < windows.sizes[row_idx])
        is_requested = np.zeros(len(windows.values), bool)
        is_requested[(windows.offsets[row_idx] + starts)[in_bounds]] = True
        yield _build_seed_rows(
            batch, windows.where(is_requested), ranges(0, windows.sizes)[is_requested]
        )


def chain_matches(rules: PassageRules, runs: pa.Array) -> pa.Array:
    chains = (
        rules.chains_by_source(run[:4] for run in row)
        for row in _iter_struct_tuples(runs)
    )
    return pa.array(list(map(list, chains)), _CHAINS_TYPE)


def request_stretches(
    rules: PassageRules, runs: pa.Array, passages: pa.Array
) -> pa.Array:
    def build_requests(
        seeds: np.ndarray, covered: Iterable[tuple[int, int]]
    ) -> list[tuple[int, ...]]:
        bitmasks = rules.doubtful_stretches(seeds[:, 0], covered)
        return [
            (*seeds[seed_idx, 1:3].tolist(), bitmask)
            for seed_idx, bitmask in bitmasks.items()
        ]

    return pa.array(
        list(
            map(build_requests, _expand_seed_runs(runs), _iter_struct_tuples(passages))
        ),
        _REQUESTS_TYPE,
    )


def list_asking_seeds(
    rules: PassageRules, runs: pa.Array, passages: pa.Array, n_words: pa.Array
) -> pa.Array:
    """List each document's unresolved and passage-boundary seeds with their first occurrences."""

    def select_seeds(
        seeds: np.ndarray, covered: list[tuple[int, int]], word_count: int
    ) -> list[tuple[int, ...]]:
        indices = [
            *rules.open_seeds(seeds[:, 0], seeds[:, 3], covered),
            *rules.edge_seeds(seeds[:, 0], covered, word_count),
        ]
        return list(map(tuple, seeds[indices, :3].tolist()))

    columns = (
        _expand_seed_runs(runs),
        map(list, _iter_struct_tuples(passages)),
        n_words.to_pylist(),
    )
    return pa.array(list(map(select_seeds, *columns)), _POSITIONS_TYPE)


def search_tiles(
    rules: PassageRules, tile: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find sources for the query regions. Input rows must be sorted by the `tile` columns."""

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        def zip_columns(*names: str) -> Iterator[tuple]:
            return zip(
                *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in names)
            )

        sizes = batch["places"].value_lengths().fill_null(0).to_numpy()
        positions = Ragged(
            batch["places"].flatten().to_numpy(), sizes_to_offsets(sizes)
        )
        fields = zip_columns("asks", "doc_id", "text_hash", "start")
        words = _unpack_words(batch["words"])
        return zip(
            zip_columns(*tile),
            fields,
            words,
            positions,
            _iter_struct_tuples(batch["passages"]),
        )

    def search(queries: list[Region], candidates: list[Region]) -> pa.RecordBatch:
        hits = Tile(rules, candidates).search(queries)
        rows = np.array(
            [(*seed, source, *passage) for seed, source, passage in hits], np.int64
        )
        return pa.record_batch(
            list(rows.reshape(-1, len(_SEED_HIT_FIELDS)).T), list(_SEED_HIT_FIELDS)
        )

    rows = (row for batch in batches for row in iter_rows(batch))
    queries, candidates, n_words = [], [], 0
    for tile_idx, (_, tile_rows) in enumerate(groupby(rows, lambda row: row[0])):
        for _, (is_query, *location), words, positions, passages in tile_rows:
            if is_query:
                queries.append(
                    Region(
                        *location, words, positions.tolist(), list(passages), tile_idx
                    )
                )
            else:
                candidates.append(Region(*location, words, tile=tile_idx))
            n_words += len(words)
        if n_words >= _WORDS_PER_SEARCH:
            yield search(queries, candidates)
            queries, candidates, n_words = [], [], 0
    yield search(queries, candidates)


def pack_words(texts: pa.Array) -> pa.Array:
    words = tokenize_normalized(normalize_code_points(texts)).hashes
    return pa.array([row.astype("<u4").tobytes() for row in words], pa.binary())


def _unpack_words(words: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed, "<u4") for packed in words.to_pylist()]


def align_chains(
    rules: PassageRules, words: pa.Array, source_words: pa.Array, chains: pa.Array
) -> pa.Array:
    rows = zip(
        _unpack_words(words),
        _unpack_words(source_words),
        _iter_struct_tuples(chains),
        strict=True,
    )
    return pa.array(align(rules, list(rows)), _PASSAGES_TYPE)


def cut_words(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Remove word ranges and return the remaining `text`, removed `spans` and `n_cut_words`.

    Each removed span includes the punctuation and whitespace after its last word. A span at the
    start of a text also includes any characters before the first word.
    """
    code_points = normalize_code_points(texts)
    words = tokenize_normalized(code_points)
    cleaned_texts, all_spans, n_cut_words = [], [], []
    text_offsets = np.repeat(code_points.offsets[:-1], words.counts)
    word_starts = Ragged(words.starts - text_offsets, sizes_to_offsets(words.counts))
    for text, starts, word_ranges in zip(
        texts.to_pylist(), word_starts, map(merged, _iter_struct_tuples(cuts))
    ):
        char_offsets = [0, *starts[1:].tolist(), len(text)]
        spans = [
            (char_offsets[first], char_offsets[last]) for first, last in word_ranges
        ]
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        cleaned_texts.append(
            "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
        all_spans.append(spans)
        n_cut_words.append(sum(last - first for first, last in word_ranges))
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.string()),
        spans=pa.array(all_spans, _SPANS_TYPE),
        n_cut_words=pa.array(n_cut_words, pa.int64()),
    )
