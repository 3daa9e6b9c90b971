"""Edit distance between sequences, using Myers' bit-parallel algorithm (JACM, 1999)."""

from collections import defaultdict
from collections.abc import Hashable, Sequence


def distances_by_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool
) -> list[int]:
    """For each `end`, return the minimum edit distance from `pattern` to any `text[start:end]`.

    If `anchored`, `start` is fixed at 0. Each column of the distance matrix is encoded as two bit
    vectors marking its vertical deltas of +1 (`v_pos`) and -1 (`v_neg`).
    """
    if not pattern:
        return [end * anchored for end in range(len(text) + 1)]
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos, v_neg, distances = mask, 0, [len(pattern)]
    for symbol in text:
        matches = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distances.append(
            distances[-1] + (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        )
        h_pos = h_pos << 1 | anchored
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & mask
        v_neg = diag_zero & h_pos & mask
    return distances


def edit_distance(first: Sequence[Hashable], second: Sequence[Hashable]) -> int:
    return distances_by_end(first, second, anchored=True)[-1]


def closest_span(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edits, start, end) of the best match in `text`, or None if it exceeds `max_edits`.

    Ties are broken by earliest end, then by shortest span.
    """
    distances = distances_by_end(pattern, text, anchored=False)
    edits = min(distances)
    if edits > max_edits:
        return None
    end = distances.index(edits)
    window = text[max(end - len(pattern) - edits, 0) : end]
    length = distances_by_end(pattern[::-1], window[::-1], anchored=True).index(edits)
    return edits, end - length, end
