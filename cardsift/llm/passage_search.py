"""Exhaustive near-duplicate passage search: seed every word and check each seed against all earlier occurrences.

A seed is a head of consecutive words plus a tail that follows it directly or after a one-word gap. Their lengths are
derived from the minimum identity, so that no placement of edits can break all the seeds of a passage.

Excerpts are grouped by the first document that contains their seed, so any two that share a seed are in the same
group. Candidate pairs are never materialized as rows: within a group, a word trigram filter prunes nearly all of
them, and the rest are aligned exactly.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.functions.scalars import with_sql_columns
from cardsift.llm.batches import Kernel, flat_map, sanitize_utf8
from cardsift.llm.chaining import MAX_SKIP, RESYNC_WORDS, Match, spanned_stretches
from cardsift.llm.words import (
    GOLDEN_RATIO_64,
    NON_SPACE_PATTERN,
    Words,
    unflatten_bytes,
    flatten_bytes,
    ngram_hashes,
    mix64,
)
from cardsift.operators.joins import Summary, broadcast_if_small
from cardsift.sources.storage import materialize

_TEXT_BYTES_PER_BUCKET = 2 << 20
# Seed buckets are shuffled in several passes to limit how much shuffle data is on disk at once.
_NUM_PASSES = 3
_SEEDED_WORDS_PER_EXCERPT = 1024
_HIT_BATCH_SIZE = 20_000
# A skewed group that costs more than this many ordinary searches is replicated to several tasks, which split the work.
_SEARCHES_PER_SHARE = 2_000
_MAX_BUCKETS_PER_GROUP = 8
# Trigrams with up to this many hits are cheap to look up. More frequent ones are skipped when the rare ones suffice.
_LOW_HIT_THRESHOLD = 16
_DISTINCTIVE_TRIPLES = 4
_ROUNDING_TOLERANCE = 1e-9

_PACKED_SEEDS_SCHEMA = "bucket bigint, seeds binary, doc_ids binary, places binary"
_OCCURRENCES_SCHEMA = "doc_id bigint, group_id bigint, place int"
_EXCERPTS_SCHEMA = (
    "group_id bigint, doc_id bigint, text_hash bigint, start int, words binary, is_open binary, searches boolean, "
    "repeats int"
)
_PASSAGES_SCHEMA = (
    "doc_id bigint, text_hash bigint, source_id bigint, source_hash bigint, "
    "start int, end int, source_start int, source_end int, n_equal int"
)

# Excerpt indices in ascending order.
Sources = range | np.ndarray


@dataclass(frozen=True)
class PassageBounds:
    """Search bounds derived from a passage's minimum length and identity, valid for any placement of edits."""

    min_words: int
    min_identity: float

    def edits(self, length):
        """Return the maximum number of edits allowed in ``length`` words."""
        return np.floor(length * (1 - self.min_identity) + _ROUNDING_TOLERANCE)

    def triples(self, length):
        """Return a lower bound on the number of unedited trigrams in ``length`` words."""
        return length * (1 - RESYNC_WORDS * (1 - self.min_identity)) - (
            RESYNC_WORDS - 1 + _ROUNDING_TOLERANCE
        )

    @property
    def _lengths(self) -> np.ndarray:
        # Longer passages need no check: one half always has at least the identity of the whole.
        return np.arange(self.min_words, 2 * self.min_words + 1)

    def _spare_words(self, head: int) -> int:
        """Return the minimum surplus of matching words over those that fit between edits without forming a seed."""
        edits = self.edits(self._lengths)
        return int((self._lengths - edits - (head - 1) * (edits + 1) - head // 2).min())

    @cached_property
    def head(self) -> int:
        return max(
            (
                head
                for head in range(1, self.min_words + 1)
                if self._spare_words(head) > 0
            ),
            default=1,
        )

    @property
    def tail(self) -> int:
        return self.head // 2

    @cached_property
    def min_seeds(self) -> int:
        """Minimum seed positions a passage shares with its source, as each seed uses at most ``tail`` spare words."""
        return max(math.ceil(self._spare_words(self.head) / max(self.tail, 1)), 1)

    @cached_property
    def margin(self) -> int:
        """Number of words a passage is extended from a seed, in both the document and the source."""
        return 2 * self.min_words + int(self.edits(2 * self.min_words))


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``sizes``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _run_starts(changes: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run of equal values, given a mask of where adjacent values differ."""
    starts = np.arange(len(changes) + 1)
    starts[1:] *= changes
    return np.maximum.accumulate(starts, out=starts)


def _unpack_binary(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(flatten_bytes(column)[0], dtype)


def _uncovered_word_mask(words: Words, found: pa.Array) -> np.ndarray:
    """Return a mask of the words not covered by any passage found so far."""
    is_uncovered = np.ones(len(words.starts), bool)
    for doc_start, spans in zip(words.bounds.tolist(), found.to_pylist()):
        for span in spans or ():
            is_uncovered[doc_start + span["start"] : doc_start + span["end"]] = False
    return is_uncovered


def _near_uncovered_word_mask(
    words: Words, found: pa.Array, max_distance: int
) -> np.ndarray:
    is_near = _uncovered_word_mask(words, found)
    for edge in np.setdiff1d(
        np.flatnonzero(np.diff(is_near)) + 1, words.bounds
    ).tolist():
        is_near[max(edge - max_distance, 0) : edge + max_distance] = True
    return is_near


def _build_packed_seeds(
    bounds: PassageBounds,
    buckets: int,
    turn: int,
    texts: pa.Array,
    doc_ids: pa.Array,
    found: pa.Array,
) -> dict:
    """Build the seeds for one shuffle pass, packed by bucket.

    Each entry of ``places`` is twice the word position, plus one if the seed is near an uncovered word.
    """
    words = Words.split(texts, NON_SPACE_PATTERN, lower=True)
    # Also search from the outermost seeds of a known passage, since it may continue beyond the aligned range.
    hashes = words.hashes()
    near_uncovered = _near_uncovered_word_mask(
        words, found, bounds.min_words // 2 + bounds.head + bounds.tail
    )
    heads = ngram_hashes(hashes, bounds.head)
    tails = ngram_hashes(hashes, bounds.tail)
    starts = np.flatnonzero(heads.astype(np.uint32) % min(_NUM_PASSES, buckets) == turn)
    rows = np.repeat(np.arange(len(texts)), words.counts)[starts]
    tail_starts = np.add.outer(starts, [bounds.head, bounds.head + 1]).ravel()
    in_bounds = np.flatnonzero(
        tail_starts + bounds.tail <= np.repeat(words.bounds[rows + 1], 2)
    )
    starts = starts[in_bounds >> 1]
    rows = rows[in_bounds >> 1]
    tail_starts = tail_starts[in_bounds]
    seeds = heads[starts] * GOLDEN_RATIO_64 + tails[tail_starts]
    places = 2 * (starts - words.bounds[rows]) + near_uncovered[starts]
    bucket = ((seeds >> 32) % math.ceil(buckets / _NUM_PASSES)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket)
    offsets = np.append(0, np.cumsum(sizes[sizes > 0]))
    columns = {
        "seeds": seeds.astype(np.uint32),
        "doc_ids": doc_ids.to_numpy()[rows],
        "places": places.astype(np.int32),
    }
    packed = {
        name: unflatten_bytes(values[order].tobytes(), offsets * values.itemsize)
        for name, values in columns.items()
    }
    return {"bucket": np.flatnonzero(sizes)} | packed


def _find_shared_seed_occurrences(
    seeds: pa.Array, doc_ids: pa.Array, places: pa.Array
) -> dict:
    """Return seed occurrences near uncovered words that match an earlier document, plus all the earlier occurrences."""
    seeds = _unpack_binary(seeds, np.uint32)
    sorted_keys = np.sort(
        seeds.astype(np.uint64) << 32 | np.arange(len(seeds), dtype=np.uint64)
    )
    is_duplicate = np.diff(sorted_keys >> 32) == 0
    shared = sorted_keys[
        np.append(is_duplicate, False) | np.append(False, is_duplicate)
    ].astype(np.uint32)
    doc_ids = _unpack_binary(doc_ids, np.int64)[shared]
    places = _unpack_binary(places, np.int32)[shared]
    _, starts, sizes = np.unique(seeds[shared], return_index=True, return_counts=True)
    first_doc_ids = np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
    is_target = (places % 2 == 1) & (doc_ids > first_doc_ids)
    keep_mask = is_target | (
        doc_ids
        < np.repeat(
            np.maximum.reduceat(np.where(is_target, doc_ids, first_doc_ids), starts),
            sizes,
        )
    )
    return {
        "doc_id": doc_ids[keep_mask],
        "group_id": first_doc_ids[keep_mask],
        "place": places[keep_mask],
    }


def _has_enough_neighbours(bounds: PassageBounds, xs: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that belong to a seed cluster dense enough to form a passage."""
    distinct = np.unique(xs)
    last_positions = distinct[bounds.min_seeds - 1 :]
    cluster_starts = np.flatnonzero(
        last_positions - distinct[: len(last_positions)] <= bounds.margin
    )
    in_cluster = np.zeros(len(distinct), bool)
    in_cluster[np.add.outer(cluster_starts, np.arange(bounds.min_seeds))] = True
    return in_cluster[np.searchsorted(distinct, xs)]


def _extract_excerpts(
    bounds: PassageBounds, texts: pa.Array, found: pa.Array, *columns: pa.Array
) -> dict:
    words = Words.split(texts, NON_SPACE_PATTERN, lower=True)
    hashes = words.hashes().astype(np.uint32)
    is_uncovered = _uncovered_word_mask(words, found)
    excerpts = {field.split()[0]: [] for field in _EXCERPTS_SCHEMA.split(", ")}
    for (doc_start, doc_end), doc_id, text_hash, group_ids, places in zip(
        pairwise(words.bounds.tolist()), *columns
    ):
        in_cluster = _has_enough_neighbours(bounds, places.values.to_numpy() >> 1)
        spans = []
        for group_id, place in zip(
            *(
                values.values.to_numpy()[in_cluster].tolist()
                for values in (group_ids, places)
            )
        ):
            x = doc_start + (place >> 1)
            is_target = bool(place & 1)
            prev_group_id, low, high, prev_is_target = (
                spans[-1] if spans else (None, 0, 0, False)
            )
            if (
                group_id == prev_group_id
                and x - high <= 2 * bounds.margin
                and x - low < _SEEDED_WORDS_PER_EXCERPT
            ):
                spans[-1] = group_id, low, x, is_target or prev_is_target
            else:
                spans.append((group_id, x, x, is_target))
        for group_id, low, high, is_target in spans:
            window = slice(
                max(low - bounds.margin, doc_start), min(high + bounds.margin, doc_end)
            )
            repeat_factor = len(hashes[window]) // max(
                len(set(hashes[window].tolist())), 1
            )
            content = (
                window.start - doc_start,
                hashes[window].tobytes(),
                is_uncovered[window].tobytes(),
                is_target,
                repeat_factor,
            )
            for column, value in zip(
                excerpts.values(),
                (group_id, doc_id.as_py(), text_hash.as_py(), *content),
            ):
                column.append(value)
    return excerpts


class _ExcerptIndex:
    """Inverted index of each group's word trigrams, over excerpts concatenated in group and document order."""

    def __init__(
        self,
        group_ids: np.ndarray,
        doc_ids: np.ndarray,
        packed_words: pa.Array,
        is_uncovered: pa.Array,
    ):
        flags, offsets = flatten_bytes(is_uncovered)
        # End each excerpt with a unique sentinel word so that no run crosses into the next excerpt.
        sentinels = (1 << 32) + np.arange(len(group_ids), dtype=np.uint64)
        self.words = np.insert(
            _unpack_binary(packed_words, np.uint32).astype(np.uint64),
            offsets[1:],
            sentinels,
        )
        self.is_open = np.insert(np.frombuffer(flags, bool), offsets[1:], False)
        self.cuts = offsets + np.arange(len(offsets))
        self.excerpt_of = np.repeat(
            np.arange(len(group_ids), dtype=np.int32), np.diff(self.cuts)
        )
        self.group_starts = _run_starts(group_ids[1:] != group_ids[:-1])
        self.document_starts = np.maximum(
            _run_starts(doc_ids[1:] != doc_ids[:-1]), self.group_starts
        )
        trigrams = ngram_hashes(
            np.append(self.words, np.zeros(RESYNC_WORDS - 1, np.uint64)), RESYNC_WORDS
        )
        trigrams += mix64(group_ids.view(np.uint64))[self.excerpt_of]
        # A key stores the trigram's rank in the upper 32 bits. A posting adds the position in the lower 32 bits.
        self.postings = trigrams.argsort()
        trigrams.sort()
        ranks = _run_starts(trigrams[1:] != trigrams[:-1])
        ranks <<= 32
        self.keys = trigrams.view(np.int64)
        self.keys[self.postings] = ranks
        self.postings += ranks
        self.postings.sort()

    def _postings(
        self, xs: np.ndarray, sources: Sources
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions, each with the start and size of its trigram's posting range in ``sources``."""
        endpoints = (
            ([sources.start], [sources.stop])
            if isinstance(sources, range)
            else (sources, sources + 1)
        )
        low, high = (
            self.postings.searchsorted(
                np.add.outer(self.keys[xs], self.cuts[indices]).ravel()
            )
            for indices in endpoints
        )
        return xs.repeat(len(endpoints[0])), low, high - low

    def shared(self, target: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``target`` whose trigram occurs in earlier documents, and their hit counts."""
        xs = np.arange(self.cuts[target], self.cuts[target + 1])
        low = self.keys[xs] >> 32
        limits = self.keys[xs] + self.cuts[self.document_starts[target]]
        is_shared = self.postings[low] < limits
        return (
            xs[is_shared],
            self.postings.searchsorted(limits[is_shared]) - low[is_shared],
        )

    def holders(self, xs: np.ndarray, sources: range, min_matches: int) -> np.ndarray:
        """Return the sources that contain the trigrams of at least ``min_matches`` positions in ``xs``."""
        positions, low, sizes = self._postings(xs, sources)
        excerpt_ids = self.excerpt_of[
            self.postings[_concat_ranges(low, sizes)] & 0xFFFFFFFF
        ]
        positions = positions.repeat(sizes)
        excerpt_ids[1:][
            (excerpt_ids[1:] == excerpt_ids[:-1]) & (positions[1:] == positions[:-1])
        ] = -1
        excerpt_ids, counts = np.unique(
            excerpt_ids[excerpt_ids >= 0], return_counts=True
        )
        return excerpt_ids[counts >= min_matches]

    def runs(self, xs: np.ndarray, sources: Sources) -> Iterator[Match]:
        """Yield batches of exact-match runs between the trigrams at ``xs`` and the sources, as arrays sorted by ``y``."""
        positions, low, sizes = self._postings(xs, sources)
        if sizes.sum() > _HIT_BATCH_SIZE and len(sources) > 1:
            yield from self.runs(xs, sources[: len(sources) // 2])
            yield from self.runs(xs, sources[len(sources) // 2 :])
        elif sizes.any():
            ys = self.postings[_concat_ranges(low, sizes)] & 0xFFFFFFFF
            hits = np.sort(((positions.repeat(sizes) - ys) << 32) + ys)
            edges = np.concatenate(
                ([0], np.flatnonzero(hits[1:] - hits[:-1] != 1) + 1, [len(hits)])
            )
            first_hits = hits[edges[:-1]]
            lengths = edges[1:] - edges[:-1] + RESYNC_WORDS - 1
            order = np.argsort(first_hits & 0xFFFFFFFF)
            y = first_hits[order] & 0xFFFFFFFF
            lengths = lengths[order]
            x = (first_hits[order] >> 32) + y
            yield Match(x, x + lengths, y, y + lengths, lengths)


def _iter_run_pairs(
    runs: Match, held: np.ndarray, first: np.ndarray, max_gap: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair each ``first`` run with itself and with later runs of its source that start within ``max_gap`` of its end."""
    ends = np.minimum(
        runs.y.searchsorted(runs.y_end + max_gap, side="right"),
        held.searchsorted(held, side="right"),
    )
    for lag in count():
        if not len(first := first[first + lag < ends[first]]):
            return
        yield first, first + lag


def _min_remaining_triples(bounds: PassageBounds, xs: np.ndarray) -> int:
    """Return the minimum number of unedited trigrams in a passage, excluding those at ``xs``."""
    lengths = np.maximum(xs + RESYNC_WORDS - xs[:, None], bounds.min_words)
    n_excluded = np.arange(1, len(xs) + 1) - np.arange(len(xs))[:, None]
    return math.ceil(
        (bounds.triples(lengths) - n_excluded).min(
            initial=bounds.triples(bounds.min_words)
        )
    )


def _filter_sources_by_rare_triples(
    bounds: PassageBounds,
    index: _ExcerptIndex,
    xs: np.ndarray,
    counts: np.ndarray,
    earlier: range,
) -> Sources:
    """Prune sources that have too few rare trigrams for a passage, even if all the frequent ones were to match."""
    max_hits = _LOW_HIT_THRESHOLD
    while (
        n_required := _min_remaining_triples(bounds, xs[counts > max_hits])
    ) < _DISTINCTIVE_TRIPLES and max_hits < counts.max():
        max_hits *= 4
    if max_hits >= counts.max() and (n_required < 1 or counts.sum() > _HIT_BATCH_SIZE):
        return earlier
    sources = index.holders(xs[counts <= max_hits], earlier, n_required)
    return sources if len(sources) * len(xs) < counts.sum() else earlier


def _find_sources_within(
    bounds: PassageBounds,
    index: _ExcerptIndex,
    xs: np.ndarray,
    sources: Sources,
    edge: int | None = None,
) -> Iterator[int]:
    """Yield the sources whose runs lie on nearby diagonals and span enough words and trigrams to form a passage."""
    for runs in index.runs(xs, sources):
        excerpt_ids = index.excerpt_of[runs.y]
        diagonals = runs.y - runs.x
        _, starts, sizes = np.unique(excerpt_ids, return_index=True, return_counts=True)
        can_begin = (
            np.maximum.reduceat(runs.x_end, starts).repeat(sizes) - runs.x
            >= bounds.min_words
        )
        can_end = np.ones(len(excerpt_ids), bool)
        if edge is not None:
            can_begin = can_begin & (runs.x < edge)
            can_end = runs.x_end > edge
        trigram_counts = np.zeros(len(excerpt_ids), int)
        covered_ends = runs.y.copy()
        is_candidate = np.zeros(len(excerpt_ids), bool)
        for first, last in _iter_run_pairs(
            runs, excerpt_ids, np.flatnonzero(can_begin), bounds.margin
        ):
            shift = np.abs(diagonals[last] - diagonals[first])
            length = runs.x_end[last] - runs.x[first]
            can_chain = (shift <= bounds.edits(np.maximum(length, bounds.margin))) & (
                length >= runs.equal[first]
            )
            added_words = can_chain * np.maximum(
                runs.y_end[last] - covered_ends[first], 0
            )
            covered_ends[first] += added_words
            trigram_counts[first] += np.minimum(
                added_words, runs.equal[last] - RESYNC_WORDS + 1
            )
            is_long = (length >= bounds.min_words) & can_end[last]
            is_candidate[first] |= (
                is_long
                & (shift <= bounds.edits(length))
                & (trigram_counts[first] >= bounds.triples(length))
            )
        yield from dict.fromkeys(excerpt_ids[is_candidate].tolist())


def _find_sources_across_edge(
    bounds: PassageBounds,
    index: _ExcerptIndex,
    xs: np.ndarray,
    sources: np.ndarray,
    edge: int,
) -> Iterator[int]:
    """Yield the sources that match on both sides of a passage boundary and may therefore extend the passage."""
    batch_size = 4
    # Start with a small batch, since one of the first few sources is often enough.
    while len(sources):
        for runs in index.runs(xs[_is_near_edge(xs, edge)], sources[:batch_size]):
            excerpt_ids = index.excerpt_of[runs.y]
            crosses_edge = np.zeros(len(excerpt_ids), bool)
            for first, last in _iter_run_pairs(
                runs, excerpt_ids, np.flatnonzero(runs.x < edge), MAX_SKIP
            ):
                crosses_edge[first] |= runs.x_end[last] > edge
            if crosses_edge.any():
                yield from _find_sources_within(
                    bounds, index, xs, np.unique(excerpt_ids[crosses_edge]), edge
                )
        sources = sources[batch_size:]
        batch_size = 8 * batch_size


def _is_near_edge(xs: np.ndarray, edge: int) -> np.ndarray:
    return (xs >= edge - MAX_SKIP - RESYNC_WORDS) & (xs <= edge + MAX_SKIP)


def _find_candidate_sources(
    bounds: PassageBounds, index: _ExcerptIndex, target: int
) -> Iterator[int]:
    """Yield the excerpts of earlier documents that may be the source of the target's uncovered words."""
    low = index.cuts[target]
    high = index.cuts[target + 1] - 1
    earlier = range(index.document_starts[target])
    xs, counts = index.shared(target)

    def can_form_passage(xs: np.ndarray) -> bool:
        min_trigrams = max(bounds.triples(bounds.min_words), 1)
        return (
            len(xs) >= min_trigrams
            and xs[-1] + RESYNC_WORDS - xs[0] >= bounds.min_words
        )

    if not can_form_passage(xs):
        return
    edges = (
        low
        + np.flatnonzero(np.diff(index.is_open[low:high], prepend=False, append=False))
    ).tolist()
    for start, end in zip(edges[::2], edges[1::2]):
        in_span = (xs >= start) & (xs + RESYNC_WORDS <= end)
        if can_form_passage(xs[in_span]) and len(
            sources := _filter_sources_by_rare_triples(
                bounds, index, xs[in_span], counts[in_span], earlier
            )
        ):
            yield from _find_sources_within(bounds, index, xs[in_span], sources)
    group_start = index.group_starts[target]
    first_doc_excerpts = range(
        group_start,
        min(
            index.document_starts.searchsorted(group_start, side="right"), earlier.stop
        ),
    )
    for edge in (edge for edge in edges if xs[0] < edge < xs[-1] + RESYNC_WORDS):
        yield from _find_sources_within(bounds, index, xs, first_doc_excerpts, edge)
        sides = (
            _is_near_edge(xs, edge) & side
            for side in (xs < edge, xs + RESYNC_WORDS > edge)
        )
        if (rarer_side := min(sides, key=lambda side: counts[side].sum())).any():
            yield from _find_sources_across_edge(
                bounds, index, xs, index.holders(xs[rarer_side], earlier, 1), edge
            )


def _claim_best_matches(
    bounds: PassageBounds, index: _ExcerptIndex, candidates: Iterable[Match]
) -> list[Match]:
    claimed = []
    starts = set()
    ends = set()
    deferred = []

    def claim_match(match: Match) -> None:
        index.is_open[match.x : match.x_end] = False
        claimed.append(match)

    # Rank by matching words minus edits, so a passage does not extend over unrelated words to a chance trigram match.
    for match in sorted(
        candidates, key=lambda m: (m.x_end - m.x - 2 * m.equal, -m.equal, m)
    ):
        if match.x in starts or match.x_end in ends:
            deferred.append(match)
        elif index.is_open[match.x : match.x_end].any():
            claim_match(match)
        starts.add(match.x)
        ends.add(match.x_end)
    for match in deferred:
        if np.count_nonzero(index.is_open[match.x : match.x_end]) >= bounds.min_words:
            claim_match(match)
    return claimed


def _claim_shared_passages(
    bounds: PassageBounds, index: _ExcerptIndex, target: int, source: int
) -> list[Match]:
    """Return the passages shared by two excerpts that contain uncovered words, and mark their words as covered."""
    low, high = index.cuts[target : target + 2].tolist()
    (runs,) = index.runs(np.arange(low, high), range(source, source + 1))
    runs = [Match(*run) for run in zip(*(values.tolist() for values in runs))]
    find_matches = partial(
        spanned_stretches, index.words, runs, bounds.min_words, bounds.edits
    )
    short_matches = list(find_matches(range(len(runs)), bounds.margin))
    claimed = _claim_best_matches(bounds, index, short_matches)
    start = min(run.x for run in runs)
    end = max(run.x_end for run in runs)
    if short_matches and end - start > bounds.margin and index.is_open[start:end].any():
        # Where edits are clustered, only a longer span may meet the identity threshold.
        search_starts = [start, *(start + np.flatnonzero(index.is_open[start:end]))]
        xs = np.unique([match.x for match in short_matches])
        anchors = set(xs.take(xs.searchsorted(search_starts), mode="clip").tolist())
        start_indices = [
            i for i, run in enumerate(runs) if run.x in anchors or index.is_open[run.x]
        ]
        claimed += _claim_best_matches(
            bounds, index, [*short_matches, *find_matches(start_indices, high - low)]
        )
    return claimed


def _search_passages(bounds: PassageBounds, *columns: pa.Array) -> dict:
    order = np.lexsort([column.to_numpy() for column in reversed(columns[:4])])
    group_ids, doc_ids, text_hashes, starts, packed_words, is_uncovered, is_target = (
        column.take(order) for column in columns
    )
    index = _ExcerptIndex(
        group_ids.to_numpy(), doc_ids.to_numpy(), packed_words, is_uncovered
    )
    doc_keys = list(zip(doc_ids.to_pylist(), text_hashes.to_pylist()))
    offsets = (starts.to_numpy() - index.cuts[:-1]).tolist()
    passages = {field.split()[0]: [] for field in _PASSAGES_SCHEMA.split(", ")}
    for target in np.flatnonzero(is_target.to_numpy(zero_copy_only=False)).tolist():
        visited, candidates = set(), _find_candidate_sources(bounds, index, target)
        while (
            source := next(
                (candidate for candidate in candidates if candidate not in visited),
                None,
            )
        ) is not None:
            visited.add(source)
            x, y = offsets[target], offsets[source]
            for run in _claim_shared_passages(bounds, index, target, source):
                ranges = x + run.x, x + run.x_end, y + run.y, y + run.y_end
                for column, value in zip(
                    passages.values(),
                    (*doc_keys[target], *doc_keys[source], *ranges, run.equal),
                ):
                    column.append(value)
                # Refresh the candidates: with more words covered, most other sources of this passage need no alignment.
                candidates = _find_candidate_sources(bounds, index, target)
    return passages


def _per_bucket(rows: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Group by ``bucket`` and apply ``kernel`` to the remaining columns of each group."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(table: pa.Table) -> pa.Table:
        columns = (
            column.combine_chunks() for column in table.drop_columns("bucket").columns
        )
        return pa.table(kernel(*columns), schema=arrow_schema)

    return rows.groupBy("bucket").applyInArrow(apply_kernel, spark_schema)


def _assign_buckets(excerpts: DataFrame, buckets: int) -> DataFrame:
    """Assign a ``bucket`` to materialized excerpts. Small groups share buckets; skewed ones get several of their own.

    A skewed group is salted and replicated so that each of its buckets has all the sources, but an excerpt is a search
    target in only one of them. Searches are independent, so the results are unchanged. The cost of a search is
    quadratic in how often its words repeat.
    """
    salt_count_sql = f"int(least(ceil(sum(pow(repeats, 2)) / {_SEARCHES_PER_SHARE}), count(*), {_MAX_BUCKETS_PER_GROUP})) AS shares"
    skewed_groups = Summary.of(
        excerpts.where("searches")
        .groupBy("group_id")
        .agg(F.expr(salt_count_sql))
        .where("shares > 1")
    )
    replicated = skewed_groups.join_to(
        excerpts, ["group_id"], ["doc_id", "start"], "left"
    )
    replicated = replicated.withColumn(
        "share", F.expr("explode(sequence(0, nvl(shares, 1) - 1))")
    )
    salted_bucket = "xxhash64(group_id, share)"
    shared_bucket = f"pmod(xxhash64(group_id), {buckets})"
    bucket_exprs = {
        "searches": "searches AND pmod(xxhash64(doc_id, start), nvl(shares, 1)) = share",
        "bucket": f"if(shares IS NULL, {shared_bucket}, {salted_bucket})",
    }
    # A bucket's size in bytes is a poor proxy for its cost, so Spark must not coalesce these partitions by size.
    num_partitions = buckets + min(
        skewed_groups.table.selectExpr("nvl(sum(shares), 0)").first()[0],
        buckets + _MAX_BUCKETS_PER_GROUP,
    )
    return (
        with_sql_columns(replicated, bucket_exprs)
        .drop("repeats", "shares", "share")
        .repartition(num_partitions, "bucket")
    )


def find_remaining_passages(
    docs: DataFrame, passages: DataFrame, bounds: PassageBounds
) -> DataFrame:
    """Find passages with words not covered by ``passages``, in the same schema. Any earlier text can be a source."""
    covered_spans = passages.groupBy("doc_id", "text_hash").agg(
        F.expr("collect_set(struct(start, end)) AS found")
    )
    buckets = (
        docs.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
        // _TEXT_BYTES_PER_BUCKET
        + 1
    )
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    docs = docs.join(broadcast_if_small(covered_spans), ["doc_id", "text_hash"], "left")

    def find_occurrences(turn: int) -> DataFrame:
        texts = docs.select(sanitize_utf8(), "doc_id", "found")
        seeds = flat_map(
            texts,
            partial(_build_packed_seeds, bounds, buckets, turn),
            _PACKED_SEEDS_SCHEMA,
        )
        return materialize(
            _per_bucket(seeds, _find_shared_seed_occurrences, _OCCURRENCES_SCHEMA)
        )

    occurrences = reduce(
        DataFrame.union, map(find_occurrences, range(min(_NUM_PASSES, buckets)))
    )
    occurrences = occurrences.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(group_id, place))) AS held")
    )
    occurrences = docs.join(
        occurrences.where(f"size(held) >= {bounds.min_seeds}").hint("merge"), "doc_id"
    )
    occurrences = occurrences.select(
        sanitize_utf8(), "found", "doc_id", "text_hash", "held.group_id", "held.place"
    )
    excerpts = materialize(
        flat_map(occurrences, partial(_extract_excerpts, bounds), _EXCERPTS_SCHEMA)
    )
    return _per_bucket(
        _assign_buckets(excerpts, buckets),
        partial(_search_passages, bounds),
        _PASSAGES_SCHEMA,
    )
