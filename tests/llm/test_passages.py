import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from matchledger.llm.kernels.chaining import PassageRules
from matchledger.llm.kernels.edits import edit_distance
from matchledger.llm.kernels.hashing import hash_windows
from matchledger.llm.kernels.ragged import Ragged, sizes_to_offsets
from matchledger.llm.passages import remove_repeated_passages, find_repeated_passages
from matchledger.llm.queries import repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    broadcast_limit,
    documents,
    reference_edit_distance_row,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    collect_sorted_tuples,
    words,
)

RULES = PassageRules()


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(1, 3), max_size=30), max_size=4))
def test_seeds_are_window_minimizers(rows):
    rules = PassageRules(seed_words=2, window=5)
    texts = Ragged(
        np.array(sum(rows, []), np.uint64), sizes_to_offsets([len(row) for row in rows])
    )
    seeds, positions = rules.seeds(texts)
    for hashes, actual in zip(
        hash_windows(texts, 2), seeds.holding(positions), strict=True
    ):
        windows = [range(start, start + 5) for start in range(len(hashes) - 4)]
        minimizers = {
            i for window in windows for i in window if hashes[i] == hashes[window].min()
        }
        assert actual.tolist() == sorted(minimizers)


@settings(deadline=None)
@given(
    st.sets(st.tuples(st.integers(0, 400), st.integers(0, 400)), max_size=40).map(
        sorted
    )
)
def test_chain_scores_match_brute_force(anchors):
    expected = []
    for x, y in anchors:
        predecessors = zip(expected, anchors)
        scores = [
            score - (x - px) - (y - py) for score, (px, py) in predecessors if py <= y
        ]
        expected.append(max([0, *scores]) + 2 * RULES.max_gap)
    assert RULES.best_chains_to(anchors)[0] == expected
    chains = list(RULES.chains(anchors))
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    assert all((np.diff(chain, axis=0) >= 0).all() for chain in chains)


def test_edited_and_moved_passages_are_aligned_with_their_source(spark):
    source = words(1, 900)
    texts = [source, source[500:700] + words(2, 90) + source[100:300]]
    texts += [
        words(n, 40) + apply_random_edits(source[200:500], 12, n) + words(-n, 40)
        for n in range(3, 13)
    ]
    texts += [source[:80] + words(20, 12) + source[80:160], words(21, 99) + source[:45]]
    passages = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    covered = {doc_id: set() for doc_id in range(len(texts))}
    for row in passages:
        doc_words = texts[row.doc_id][row.start_word : row.end_word]
        source_words = texts[row.source_id][row.source_start_word : row.source_end_word]
        assert edit_distance(doc_words, source_words) <= row.edits <= len(doc_words) / 5
        assert row.source_id < row.doc_id and len(doc_words) >= 50
        covered[row.doc_id] |= set(range(row.start_word, row.end_word))
    assert covered[1] == {*range(200), *range(290, 490)}
    for doc_id in range(2, 12):
        copied = set(range(40, len(texts[doc_id]) - 40))
        assert covered[doc_id] <= copied and len(covered[doc_id]) > 0.95 * len(copied)
    assert covered[12] == set(range(172))
    assert covered[0] == covered[13] == set()


def holds_a_passage(own: list[str], source: list[str]) -> bool:
    """Check by brute force whether `own` repeats a passage from `source`.

    Uses the reference edit distance on all span pairs that start and end on matching words.
    """
    pairs = [(x, y) for x, a in enumerate(own) for y, b in enumerate(source) if a == b]
    return any(
        5
        * reference_edit_distance_row(
            own[x : last_x + 1], source[y : last_y + 1], True
        )[-1]
        <= last_x + 1 - x
        for x, y in pairs
        for last_x, last_y in reversed(pairs)
        if last_x + 1 - x >= 50 and last_y >= y
    )


def test_short_edited_passage_detection_matches_brute_force(spark):
    # The copies are synthetic and deliberately corrupted.
    cases = [
        (size, percent) for size in range(50, 101, 5) for percent in (5, 10, 15, 20)
    ] * 2
    sources = [words(n, size) for n, (size, _) in enumerate(cases)]
    copies = [
        apply_random_edits(sources[n], size * percent // 100, n)
        for n, (size, percent) in enumerate(cases)
    ]
    for size, positions in (
        (50, range(2, 50, 5)),
        (50, range(4, 46, 4)),
        (122, range(49, 73)),
    ):
        sources.append(words(len(sources), size))
        copies.append(
            [
                f"new{i}" if i in positions else word
                for i, word in enumerate(sources[-1])
            ]
        )
    texts = sources + copies
    passages = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    match_flags = list(map(holds_a_passage, copies, sources))
    assert match_flags[-3:] == [True, False, True] and sum(match_flags) > 75
    expected = {
        doc_id
        for doc_id, has_match in enumerate(match_flags, len(sources))
        if has_match
    }
    assert {row.doc_id for row in passages} == expected
    for row in passages:
        doc_words = texts[row.doc_id][row.start_word : row.end_word]
        source_words = texts[row.source_id][row.source_start_word : row.source_end_word]
        assert (
            len(doc_words) >= 50
            and edit_distance(doc_words, source_words)
            <= row.edits
            <= len(doc_words) / 5
        )


def test_finds_passage_when_earlier_documents_contain_its_fragments(spark):
    passage = words(1, 60)
    texts = [passage[:45], passage[15:], words(2, 30) + passage, passage + words(3, 30)]
    passages_df = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_sorted_tuples(passages_df.drop("text_hash")) == [
        (3, 0, 60, 2, 30, 90, 0)
    ]


def test_finds_edited_passage_when_earlier_documents_contain_its_fragments(spark):
    passage = words(1, 60)
    # The copy is synthetic, with one word deliberately changed.
    copy = [*passage[:30], "changed", *passage[31:]]
    texts = [passage[:45], passage[15:], words(2, 30) + passage, copy + words(3, 30)]
    passages_df = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_sorted_tuples(passages_df.drop("text_hash")) == [
        (3, 0, 60, 2, 30, 90, 1)
    ]


def test_finds_source_across_tiles_and_with_duplicate_doc_ids(spark, monkeypatch):
    monkeypatch.setattr("matchledger.llm.passages._TILE_SIDE", 4)
    passage, other = words(1, 60), words(2, 90)
    fragments = [words(n + 10, 30) + passage[n % 5 * 10 :][:20] for n in range(30)]
    # The copy is synthetic, with every sixth word deliberately changed.
    copy = [f"new{i}" if i % 6 == 3 else word for i, word in enumerate(passage)]
    rows = [*enumerate([*fragments, other, passage]), (40, copy), (40, other)]
    passages_df = find_repeated_passages(
        documents(spark, [(n, " ".join(text)) for n, text in rows])
    )
    assert collect_sorted_tuples(passages_df.drop("text_hash")) == [
        (40, 0, 60, 31, 0, 60, 10),
        (40, 0, 90, 30, 0, 90, 0),
    ]


def test_removal_keeps_first_occurrence_and_handles_edge_cases(spark):
    passage = generate_text(1, 50)
    long_text = generate_text(2, 60_000)
    repetitive_text = "la " * 700
    rows = [
        *[(1, f"{passage}. {passage}")] * 2,
        *[(2, f"Élan: {passage.upper()}!! End.")] * 2,
        (2, "another text under the same id"),
        (None, passage),
        (3, long_text),
        (4, f"« {long_text} »"),
        (5, repetitive_text),
        (6, repetitive_text),
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 10)])
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "n_cut_words", "text") == [
        (None, 0, passage),
        *[(1, 0, rows[0][1])] * 2,
        (2, 0, rows[4][1]),
        *[(2, 50, "Élan: End.")] * 2,
        (3, 0, long_text),
        (4, 60_000, ""),
        (5, 0, repetitive_text),
        (6, 700, ""),
        *((doc_id, 0, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)),
    ]
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_removes_passages_when_spans_exceed_broadcast_limit(spark):
    passages = [generate_text(n % 20, 60) for n in range(40)] + [
        generate_text(99, 60)
    ] * 40
    texts = [f"intro{n} {passage}" for n, passage in enumerate(passages)]
    with broadcast_limit(spark, 1000):
        deduplicated_df = remove_repeated_passages(
            documents(spark, [*enumerate(texts), (None, texts[0])])
        )
        actual = collect_sorted_tuples(deduplicated_df, "doc_id", "text")
    first_occurrences = enumerate(map(passages.index, passages))
    expected = [
        (n, texts[n] if n == first_id else f"intro{n} ")
        for n, first_id in first_occurrences
    ]
    assert actual == [(None, texts[0]), *expected]


def test_removes_all_exact_repeats_from_sample_documents(spark, sample_folder):
    results_by_id = {
        row.doc_id: row for row in repeated_passages(spark, sample_folder).collect()
    }
    seen: dict[tuple, int] = {}
    for row in sorted(
        read_sample_rows(sample_folder, "documents"), key=lambda row: row["doc_id"]
    ):
        matches, result = (
            list(re.finditer(r"[^\W_]+", row["text"])),
            results_by_id[row["doc_id"]],
        )
        tokens = [match[0].lower() for match in matches]
        for i in range(len(tokens) - 49):
            if (
                seen.setdefault(tuple(tokens[i : i + 50]), row["doc_id"])
                < row["doc_id"]
            ):
                start, end = matches[i].start(), matches[i + 49].end()
                assert any(
                    span.start <= start and end <= span.end for span in result.spans
                )
        n_removed_chars = sum(end - start for start, end in result.spans)
        assert len(result.text) == len(row["text"]) - n_removed_chars
    assert (
        0
        < sum(row.has_repeats for row in results_by_id.values())
        < len(results_by_id) / 4
    )
