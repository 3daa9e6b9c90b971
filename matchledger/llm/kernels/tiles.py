"""Find shared passages by searching the text regions around related seeds."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from matchledger.llm.kernels.chaining import Passage, PassageRules
from matchledger.llm.kernels.extension import WordSequences
from matchledger.llm.kernels.hashing import GOLDEN_GAMMA, find_sorted, mix
from matchledger.llm.kernels.holders import (
    WordDistanceIndex,
    RunPairs,
    Sites,
    TrigramIndex,
    hash_to_slots,
)
from matchledger.llm.kernels.intervals import merged
from matchledger.llm.kernels.ragged import (
    Ragged,
    sizes_to_offsets,
    ranges,
    chunk_by_size,
)

# Up to this many pairs of equal seeds, aligning them all is faster than pruning.
_FEW_PAIRS = 512
_PAIRS_PER_BATCH = 2**18
# One alignment costs about as much as this many word-distance bound checks.
_BOUNDS_PER_ALIGNMENT = 32
_INITIAL_CANDIDATES = 2
_INITIAL_PAIRS = 1, 8


class Region(NamedTuple):
    """A text's `words` from word `start`, with its query positions (`places`) and known passages.

    Regions are compared only within the same `tile`, so small tiles can be searched in one batch.
    """

    doc_id: int
    text_hash: int
    start: int
    words: np.ndarray
    places: Sequence[int] = ()
    passages: Sequence[tuple[int, int]] = ()
    tile: int = 0


class SeedHit(NamedTuple):
    """A `seed`, identified by (document id, text hash, position), and a passage containing it."""

    seed: tuple[int, int, int]
    source_id: int
    passage: Passage


class Tile:
    """Candidate source regions, deduplicated by keeping the earliest of identical regions."""

    def __init__(self, rules: PassageRules, sources: Sequence[Region]):
        distinct: dict[tuple[int, bytes], Region] = {}
        for source in sorted(sources, key=lambda region: region[:3]):
            distinct.setdefault((source.tile, source.words.tobytes()), source)
        self._rules = rules
        self._holders = list(distinct.values())

    def search(self, queries: Sequence[Region]) -> Iterator[SeedHit]:
        """Yield the query seeds that have a match, each with its earliest source and passage.

        Besides the given positions, every uncovered seed near a passage is queried, regardless of
        the words after it. A passage can continue through such a seed after a burst of edits.
        """
        if not queries or not self._holders:
            return
        rules = self._rules
        texts = _SearchTexts(self._rules, self._holders, queries)
        offsets = texts.offsets.tolist()
        is_query, is_uncovered, was_searched, was_fully_searched = np.zeros(
            (4, offsets[-1]), bool
        )

        def set_range(
            mask: np.ndarray, index: int, x: int, x_end: int, value: bool
        ) -> None:
            view = mask[offsets[index] : offsets[index + 1]]
            start = texts.regions[index].start
            view[max(x - start, 0) : max(x_end - start, 0)] = value

        def record_passage(index: int, x: int, x_end: int) -> None:
            set_range(is_uncovered, index, x, x_end - rules.seed_words + 1, False)
            set_range(is_query, index, x - rules.max_gap, x_end + rules.max_gap, True)

        positions = []
        for query_index, query in enumerate(queries, len(self._holders)):
            end = query.start + len(query.words) - rules.seed_words + 1
            set_range(is_uncovered, query_index, query.start, end, True)
            positions += [
                offsets[query_index] + x - query.start for x in query.places if x < end
            ]
            for passage in merged(query.passages):
                record_passage(query_index, *passage)
        is_query[positions] = True
        while (is_query := is_query & is_uncovered).any():
            hits = list(
                _PassageSearch(
                    rules, texts, is_query, was_searched, was_fully_searched
                ).finds()
            )
            is_query[:] = False
            for position, *passage in hits:
                query_index, source_index = texts.owners(
                    np.array([position, passage[2]])
                ).tolist()
                query, source = texts.regions[query_index], texts.regions[source_index]
                x, y = (
                    query.start - offsets[query_index],
                    source.start - offsets[source_index],
                )
                passage = Passage(*map(sum, zip(passage, (x, x, y, y, 0))))
                record_passage(query_index, passage.x, passage.x_end)
                yield SeedHit(
                    (query.doc_id, query.text_hash, position + x),
                    source.doc_id,
                    passage,
                )


class _SearchTexts:
    """Concatenated words of the sources (by id), then the queries. Seeds are offsets into them."""

    def __init__(
        self, rules: PassageRules, sources: Sequence[Region], queries: Sequence[Region]
    ):
        self._rules = rules
        self.regions = [*sources, *queries]
        self.offsets = sizes_to_offsets([len(region.words) for region in self.regions])
        self.ids = np.array([region.doc_id for region in self.regions])
        self._salts = mix(np.array([region.tile for region in self.regions], np.uint64))
        self.words = np.concatenate([region.words for region in self.regions])
        self.words ^= self._salts.astype(np.uint32).repeat(np.diff(self.offsets))
        self.strands = WordSequences(rules, self.words)
        offsets = self.offsets[: len(sources) + 1]
        self._held = Ragged(self.words[: offsets[-1]], offsets)
        self._n_bits = min(len(self.words).bit_length(), 20)
        self._slots = hash_to_slots(self.words, rules.seed_words, self._n_bits)

    @cached_property
    def triples(self) -> TrigramIndex:
        return TrigramIndex(self._rules, self.strands, self._held)

    def owners(self, seeds: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(seeds, "right") - 1

    def hashes(self, seeds: np.ndarray) -> np.ndarray:
        hashes = self._salts[self.owners(seeds)]
        for offset in range(self._rules.seed_words):
            hashes = hashes * GOLDEN_GAMMA + self.words[seeds + offset]
        return hashes

    def before(self, seeds: np.ndarray) -> np.ndarray:
        """Return the word preceding each seed, or -1 at the start of a region."""
        is_first = seeds == self.offsets[self.owners(seeds)]
        return np.where(is_first, -1, self.words[seeds - 1].astype(np.int64))

    def held_like(self, seeds: np.ndarray) -> np.ndarray:
        """Return the source seeds equal to any of `seeds`, plus a few false positives."""
        is_queried = np.zeros(2**self._n_bits, bool)
        is_queried[self._slots[seeds]] = True
        matches = np.flatnonzero(is_queried[self._slots[: len(self._held.values)]])
        return matches[
            matches + self._rules.seed_words <= self.offsets[self.owners(matches) + 1]
        ]

    def sites(self, first_seeds: np.ndarray, last_seeds: np.ndarray) -> Sites:
        region_indices = self.owners(first_seeds)
        ends = last_seeds + self._rules.seed_words
        lower_bounds = np.maximum(
            first_seeds - self._rules.margin, self.offsets[region_indices]
        )
        upper_bounds = np.minimum(
            ends + self._rules.margin, self.offsets[region_indices + 1]
        )
        return Sites(first_seeds, ends, lower_bounds, upper_bounds, region_indices)


class _SeedIndex:
    """Seeds sorted by hash id (`kinds`) and grouped into sites: runs of adjacent equal seeds."""

    def __init__(self, texts: _SearchTexts, seeds: np.ndarray, hash_ids: np.ndarray):
        self.keys = np.sort(hash_ids * (len(texts.words) + 1) + seeds)
        self.kinds, self.seeds = np.divmod(self.keys, len(texts.words) + 1)
        self.before = texts.before(self.seeds)
        self.firsts = np.flatnonzero(
            (np.diff(self.keys, prepend=-2) > 1) | (self.before < 0)
        )
        self.sizes = np.diff(self.firsts, append=len(seeds))
        self.sites = texts.sites(
            self.seeds[self.firsts], self.seeds[self.firsts] + self.sizes - 1
        )
        self.ids = texts.ids[self.sites.regions]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the seeds selected by `mask` in each site."""
        return np.add.reduceat(mask, self.firsts, dtype=np.int64)


class _PassageSearch:
    """Pair query seeds with equal seeds in earlier sources until each has a passage.

    A seed is a continuation if the previous seed is also queried and its preceding word matches
    most sources. The pair one word earlier then covers those sources, so a common line costs one
    search rather than one per word. `was_searched` tracks the seeds already tried, and
    `was_fully_searched` those tried against all sources.
    """

    def __init__(
        self,
        rules: PassageRules,
        texts: _SearchTexts,
        is_query: np.ndarray,
        was_searched: np.ndarray,
        was_fully_searched: np.ndarray,
    ):
        self._rules, self._texts = rules, texts
        query = np.flatnonzero(is_query & ~was_fully_searched)
        hashes, hash_ids = np.unique(texts.hashes(query), return_inverse=True)
        source = texts.held_like(query)
        is_queried, source_hash_ids = find_sorted(hashes, texts.hashes(source))
        self._held = source = _SeedIndex(texts, source[is_queried], source_hash_ids)
        counts = np.bincount(source.kinds, minlength=len(hashes))
        self._asking = query = _SeedIndex(
            texts, query[counts[hash_ids] > 0], hash_ids[counts[hash_ids] > 0]
        )
        sorted_prev_words = np.sort(source.kinds << 33 | source.before + 1) % 2**33 - 1
        self._usual = np.append(sorted_prev_words, -1)[
            counts.cumsum() - counts + counts // 2
        ]
        self._is_unusual = source.before != self._usual[source.kinds]
        self._follows = is_query[query.seeds - 1] & (query.before >= 0)
        self._follows &= query.before == self._usual[query.kinds]
        self._is_waiting = ~(self._follows & was_searched[query.seeds])
        was_searched[query.seeds], was_fully_searched[query.seeds] = (
            True,
            ~self._follows,
        )

    def finds(self) -> Iterator[list[int]]:
        """Yield each matched seed's position followed by the fields of its passage."""
        pending, n_pending = [], 0
        for pairs in self._candidates():
            pending.append(pairs)
            if (n_pending := n_pending + len(pairs[0])) >= _PAIRS_PER_BATCH:
                yield from self._in_order_of_id(*np.hstack(pending))
                pending, n_pending = [], 0
        if n_pending:
            yield from self._in_order_of_id(*np.hstack(pending))

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate site pairs, grouped by query site and ordered by source document id."""
        query = self._asking
        source = self._held
        n_hashes = len(self._usual)
        is_leading = query.count(self._is_waiting & ~self._follows) > 0
        is_continuation = (query.count(self._is_waiting) > 0) & ~is_leading
        for query_mask, source_counts in (is_leading, source.sizes), (
            is_continuation,
            source.count(self._is_unusual),
        ):
            groups, n_seeds = [], []
            for side, sites in (query, np.flatnonzero(query_mask)), (
                source,
                np.flatnonzero(source_counts),
            ):
                hash_ids = side.kinds[side.firsts[sites]]
                groups.append(
                    Ragged(
                        sites,
                        sizes_to_offsets(np.bincount(hash_ids, minlength=n_hashes)),
                    )
                )
                n_seeds.append(np.bincount(hash_ids, side.sizes[sites], n_hashes))
            queries, sources = groups
            n_site_pairs = queries.sizes * sources.sizes
            n_pairs = (
                n_seeds[0] * sources.sizes + n_seeds[1] * queries.sizes - n_site_pairs
            )
            rare_ids = np.flatnonzero((n_pairs > 0) & (n_pairs <= _FEW_PAIRS))
            for chunk in chunk_by_size(n_site_pairs[rare_ids], _PAIRS_PER_BATCH):
                query_sites = queries.take(rare_ids[chunk])
                source_sites = sources.take(rare_ids[chunk].repeat(query_sites.sizes))
                query_sites = query_sites.values.repeat(source_sites.sizes)
                source_sites = source_sites.values
                is_earlier = source.ids[source_sites] < query.ids[query_sites]
                yield query_sites[is_earlier], source_sites[is_earlier]
            for hash_id in np.flatnonzero(n_pairs > _FEW_PAIRS):
                sides = (
                    group.values[slice(*group.offsets[hash_id : hash_id + 2])]
                    for group in groups
                )
                yield from self._hopeful(*sides)

    def _hopeful(
        self, query_sites: np.ndarray, source_sites: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the site pairs of a frequent seed that are not pruned by any bound."""
        rules = self._rules
        texts = self._texts
        query = self._asking
        source = self._held
        query_sites = query_sites[query.ids[query_sites].argsort()]
        ids = source.ids[source_sites]
        sites = source.sites.take(source_sites)
        chunk_size = _PAIRS_PER_BATCH // (len(ids) + rules.margin) + 1

        def build_candidate_mask(own: np.ndarray) -> np.ndarray:
            earlier = slice(ids.searchsorted(query.ids[own[-1]]))
            mask = ids[earlier] < query.ids[own, None]
            if (
                mask.size
                and query.sizes[own].min() == 1
                and TrigramIndex.can_tell(rules)
            ):
                mask &= texts.triples.are_enough(
                    query.sites.take(own), sites.take(earlier)
                )
            return mask

        def mask_to_pairs(
            own: np.ndarray, mask: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            rows, columns = np.divmod(np.flatnonzero(mask), max(mask.shape[1], 1))
            return own[rows], source_sites[columns]

        # Defer query sites that still have many candidates, so they can be pruned together.
        deferred, n_deferred_pairs = [], 0
        for chunk in np.split(
            query_sites, range(chunk_size, len(query_sites), chunk_size)
        ):
            n_pairs = np.count_nonzero(mask := build_candidate_mask(chunk), axis=1)
            n_pairs = n_pairs * (
                query.sizes[chunk] + source.sizes[source_sites].mean() - 1
            )
            should_defer = n_pairs * _BOUNDS_PER_ALIGNMENT > len(source_sites)
            deferred.append(chunk[should_defer])
            n_deferred_pairs += n_pairs[should_defer].sum()
            yield mask_to_pairs(chunk[~should_defer], mask[~should_defer])
        if not len(query_sites := np.concatenate(deferred)):
            return
        use_index = n_deferred_pairs > _FEW_PAIRS + len(source_sites)
        distance_index = (
            WordDistanceIndex(rules, texts.strands, sites) if use_index else None
        )
        for chunk in np.split(
            query_sites, range(chunk_size, len(query_sites), chunk_size)
        ):
            mask = build_candidate_mask(chunk)
            if distance_index:
                mask &= distance_index.are_near_enough(
                    query.sites.take(chunk), mask.shape[1]
                )
            yield mask_to_pairs(chunk, mask)

    def _in_order_of_id(
        self, query_sites: np.ndarray, source_sites: np.ndarray
    ) -> Iterator[list[int]]:
        """Try each query site's sources in growing batches while it still has unmatched seeds."""
        query = self._asking
        batch_size = _INITIAL_CANDIDATES
        starts = np.flatnonzero(np.diff(query_sites, prepend=-1))
        ends = np.append(starts[1:], len(query_sites))
        while len(starts):
            batch = ranges(starts, np.minimum(ends - starts, batch_size))
            sizes = (
                query.sizes[query_sites[batch]] + self._held.sizes[source_sites[batch]]
            )
            for chunk in chunk_by_size(
                sizes + self._rules.core_edits, _PAIRS_PER_BATCH
            ):
                pairs = self._seed_pairs(
                    query_sites[batch[chunk]], source_sites[batch[chunk]]
                )
                yield from self._in_order_of_place(*pairs)
            is_active = (query.count(self._is_waiting) > 0)[query_sites[starts]] & (
                starts + batch_size < ends
            )
            starts = starts[is_active] + batch_size
            ends = ends[is_active]
            batch_size = 4 * batch_size

    def _seed_pairs(
        self, query_sites: np.ndarray, source_sites: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand site pairs into the (query, source) seed pairs that still need to be tried."""
        query, source = self._asking, self._held
        sites = query.sites.take(query_sites), source.sites.take(source_sites)
        runs = RunPairs(self._rules, self._texts.words, *sites)
        first_seeds = np.stack([query.firsts[query_sites], source.firsts[source_sites]])
        sizes = query.sizes[query_sites] * runs.may_align()
        own = ranges(first_seeds[0], sizes)
        pairs = np.arange(len(query_sites)).repeat(sizes)
        own, pairs = own[self._is_waiting[own]], pairs[self._is_waiting[own]]
        starts = first_seeds[1, pairs]
        sizes = source.sizes[source_sites[pairs]]
        # All seeds in a site except the first have the same preceding word.
        sizes[self._follows[own] & ~self._is_unusual[starts + sizes - 1]] = 1
        own = own.repeat(sizes)
        candidates = ranges(starts, sizes)
        pairs = pairs.repeat(sizes)
        should_align = ~self._follows[own] | self._is_unusual[candidates]
        should_align &= runs.may_align_at(
            pairs, [own, candidates] - first_seeds.take(pairs, axis=1)
        )
        return own[should_align], candidates[should_align]

    def _in_order_of_place(
        self, own: np.ndarray, candidates: np.ndarray
    ) -> Iterator[list[int]]:
        """Align each site's earliest pairs first, since one passage often covers all the rest."""
        order = np.lexsort([candidates, own])
        own, candidates = own[order], candidates[order]
        groups = 2 * self._asking.firsts.searchsorted(own, "right") + self._follows[own]
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        round_ids = np.digitize(
            ranges(0, np.diff(starts, append=len(own))), _INITIAL_PAIRS
        )
        if len(own) <= _FEW_PAIRS:
            round_ids[:] = 0
        for round_id in range(len(_INITIAL_PAIRS) + 1):
            if len(
                selected := np.flatnonzero(
                    (round_ids == round_id) & self._is_waiting[own]
                )
            ):
                yield from self._align(own[selected], candidates[selected])

    def _align(self, own: np.ndarray, candidates: np.ndarray) -> Iterator[list[int]]:
        """Yield each query seed's first passage, which also resolves the equal seeds within it."""
        texts = self._texts
        query = self._asking
        is_continuation = self._follows
        x = query.seeds[own]
        y = self._held.seeds[candidates]
        bounds = np.stack([*texts.sites(x, x)[2:4], *texts.sites(y, y)[2:4]])
        passages, is_found = texts.strands.pass_through(x, y, bounds)
        for offset in range(self._rules.seed_words):
            is_found &= texts.words[x + offset] == texts.words[y + offset]
        indices, first_matches = np.unique(own[is_found], return_index=True)
        hits = np.vstack([x, passages])[:, np.flatnonzero(is_found)[first_matches]]
        n_covered = hits[2] - self._rules.seed_words + 1 - hits[0]
        ends = query.keys.searchsorted(query.keys[indices] + n_covered)
        for index, end, hit in zip(indices.tolist(), ends.tolist(), hits.T):
            if self._is_waiting[index]:
                self._is_waiting[index:end] &= (
                    is_continuation[index:end] != is_continuation[index]
                )
                yield hit.tolist()
