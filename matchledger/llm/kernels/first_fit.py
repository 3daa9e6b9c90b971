"""Split documents into chunks of token IDs and pack them into sequences using first-fit."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from matchledger.llm.kernels.bpe import ENCODER_SLICE_BYTES
from matchledger.llm.kernels.ragged import sizes_to_offsets, ranges
from matchledger.llm.kernels.text import split_batches

ID_BYTES = 4


def cut_documents(
    vocabulary: Broadcast, capacity: int, eos_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize (`doc_id`, `text`) rows into chunks of `capacity` tokens, plus any remainder."""
    for batch in split_batches(batches, ENCODER_SLICE_BYTES):
        encoded = vocabulary.value.encoder.ids(batch["text"])
        token_ids = np.insert(encoded.values, encoded.offsets[1:], eos_id)
        doc_tokens = encoded.sizes + 1
        n_chunks = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
        starts = ranges(0, n_chunks) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        byte_offsets = (sizes_to_offsets(lengths) * ID_BYTES).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )


class TournamentTree:
    """Track free capacity in a growable list of bins. Internal nodes store their subtree maximum."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        # Node 1 is the root, node n has children 2n and 2n + 1, and the leaves are the bins.
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the first bin it fits in and return (bin index, offset in the bin)."""
        if not 0 <= size <= self._capacity:
            raise ValueError(
                f"a piece of {size} tokens fits no sequence of {self._capacity}"
            )
        if self._room[1] < size:
            self._double()
        free_space = self._room
        n_bins = len(self._room) // 2
        node = 1
        while node < n_bins:
            node = 2 * node if free_space[2 * node] >= size else 2 * node + 1
        assignment = node - n_bins, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return assignment

    def _double(self) -> None:
        n_bins = len(self._room) // 2
        free_space = [0] * 2 * n_bins + self._room[n_bins:] + [self._capacity] * n_bins
        for node in range(2 * n_bins - 1, 0, -1):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        self._room = free_space


def place_pieces(
    capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add `bin` and `offset` columns to chunks presorted by `group` and descending `length`.

    Chunks are streamed; only the current group's tree is kept in memory.
    """
    current_group, bins = None, None
    for batch in batches:
        assignments = np.empty((2, len(batch)), np.int64)
        chunks = zip(
            batch["group"].to_pylist(), batch["length"].to_pylist(), strict=True
        )
        for row, (group, length) in enumerate(chunks):
            if group != current_group:
                current_group = group
                bins = TournamentTree(capacity)
            assignments[:, row] = bins.place(length)
        yield batch.append_column("bin", assignments[0]).append_column(
            "offset", assignments[1]
        )
