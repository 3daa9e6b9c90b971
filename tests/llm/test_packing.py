import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchledger.llm.kernels.first_fit import TournamentTree
from matchledger.llm.packing import assemble_sequences, pack_documents
from matchledger.llm.queries import packed_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    load_reference_tokenizer,
    generate_text,
    read_sample_rows,
    collect_sorted_tuples,
)


@given(st.lists(st.integers(1, 20), max_size=80))
def test_tournament_tree_matches_linear_first_fit(sizes):
    tree, loads = TournamentTree(20), [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, load in enumerate(loads) if load + size <= 20)
        assert tree.place(size) == (expected_bin, loads[expected_bin])
        loads[expected_bin] += size


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="fits no sequence"):
        TournamentTree(4).place(5)


def reference_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer, pieces = load_reference_tokenizer(), []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = range(0, len(ids), capacity)
        pieces += [
            (doc_id, start, len(ids), ids[start : start + capacity].tobytes())
            for start in starts
        ]
    return in_order(pieces)


def sequence_sizes(pieces) -> list[int]:
    """Return each sequence's token count, asserting its pieces are contiguous and longest first."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for parts in sequences.values():
        lengths = [part.length for part in parts]
        assert [part.offset for part in parts] == [0, *accumulate(lengths[:-1])]
        assert lengths == sorted(lengths, reverse=True)
    return [parts[-1].offset + parts[-1].length for parts in sequences.values()]


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "a tie")] * 3,
        (None, "no id"),
        (21, generate_text(1, 30_000)),
    ]
    rows += [(100 + seed, generate_text(seed, seed)) for seed in range(60)]
    packed = pack_documents(documents(spark, rows), capacity=64, documents_per_group=20)
    assert collect_sorted_tuples(
        packed, "doc_id", "start", "doc_tokens", "ids"
    ) == reference_pieces(rows, 64)
    assert max(sequence_sizes(packed.collect())) == 64
    reordered = documents(spark, rows[::-1]).repartition(3)
    assert collect_sorted_tuples(
        pack_documents(reordered, capacity=64, documents_per_group=20)
    ) == collect_sorted_tuples(packed)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    docs = documents(spark, [(1, "a b c d"), (2, "a"), (3, "a b c")])
    sequences = assemble_sequences(
        pack_documents(docs, capacity=8), capacity=8, pad_id=9
    )
    a, b, c, d = load_reference_tokenizer().encode("a b c d").ids
    assert [
        (doc_ids, lengths, np.frombuffer(ids, "<u4").tolist())
        for doc_ids, lengths, ids in collect_sorted_tuples(
            sequences, "doc_ids", "lengths", "ids"
        )
    ] == [([1, 2], [5, 2], [a, b, c, d, 0, a, 0, 9]), ([3], [4], [a, b, c, 0])]


def test_empty_table_returns_no_sequences(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).collect() == []


def test_packs_sample_documents_with_low_padding_overhead(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_folder, "documents")
    ]
    pieces = packed_pieces(spark, sample_folder).collect()
    assert in_order((p.doc_id, p.start, p.doc_tokens, p.ids_crc32) for p in pieces) == [
        (*piece[:3], zlib.crc32(piece[3])) for piece in reference_pieces(rows, 1024)
    ]
    sizes = sequence_sizes(pieces)
    assert max(sizes) == 1024 and sum(sizes) > 0.99 * 1024 * len(sizes)
