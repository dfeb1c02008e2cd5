"""Collinear chaining and alignment of seed matches between one document and one source.

``x`` is a word position in the document and ``y`` is a word position in the source.
"""

import math
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

Seed = tuple[int, int]

# An alignment resynchronizes when this many words match after skipping up to MAX_SKIP words on either side.
RESYNC_WORDS = 3
MAX_SKIP = 10
_SKIPS = sorted(
    ((dx, dy) for dx in range(MAX_SKIP + 1) for dy in range(MAX_SKIP + 1) if dx or dy),
    key=lambda skip: (max(skip), abs(skip[0] - skip[1])),
)
_MAX_CACHED_TABLES = 32


class Match(NamedTuple):
    """Aligned word ranges in the document and the source, with the number of matching words."""

    x: int
    x_end: int
    y: int
    y_end: int
    equal: int


class PrefixMaximum:
    """Fenwick tree supporting point updates (increase only) and exclusive prefix-maximum queries in O(log n)."""

    def __init__(self, size: int, min_value):
        self.cells = [min_value] * (size + 1)

    def offer(self, position: int, value) -> None:
        position += 1
        while position < len(self.cells):
            self.cells[position] = max(self.cells[position], value)
            position += position & -position

    def before(self, position: int):
        max_value = self.cells[0]
        while position:
            max_value = max(max_value, self.cells[position])
            position -= position & -position
        return max_value


def _find_anchors(seeds: Iterable[Seed], reach: int) -> list[list[Seed]]:
    """Group seeds on the same diagonal into anchors, with consecutive seeds at most ``reach`` words apart."""
    anchors = []
    for x, y in sorted(seeds, key=lambda seed: (seed[0] - seed[1], seed[0])):
        prev_x, prev_y = anchors[-1][-1] if anchors else (-math.inf, 0)
        if x - prev_x == y - prev_y <= reach:
            anchors[-1].append((x, y))
        else:
            anchors.append([(x, y)])
    return anchors


def find_best_predecessors(
    matches: Sequence[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the match's predecessor in it (-1 if none).

    A chain's score is the sum of its ``equal`` counts minus ``gap_cost`` per word skipped on either side. The gap
    penalty separates into one term per endpoint, so a sweep along x needs only a prefix maximum over y.
    """
    y_ends = sorted({match.y_end for match in matches})
    prefix_max = PrefixMaximum(len(y_ends), (-math.inf, -1))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    events = [
        (x, is_start, i)
        for i, match in enumerate(matches)
        for x, is_start in ((match.x, 1), (match.x_end, 0))
    ]
    for _, is_start, i in sorted(events):
        match = matches[i]
        if is_start:
            best_score, predecessor = prefix_max.before(bisect_right(y_ends, match.y))
            gain = best_score - gap_cost * (match.x + match.y)
            scores[i], predecessors[i] = (
                (match.equal + gain, predecessor) if gain > 0 else (match.equal, -1)
            )
        else:
            prefix_max.offer(
                bisect_left(y_ends, match.y_end),
                (scores[i] + gap_cost * (match.x_end + match.y_end), i),
            )
    return scores, predecessors


def chain_seeds(
    seeds: Iterable[Seed], seed_words: int, reach: int, gap_cost: float
) -> Iterator[list[Seed]]:
    """Partition the seeds into chains that increase in both x and y, yielding the highest-scoring chain first."""
    anchors = _find_anchors(seeds, reach)
    if len(anchors) == 1:
        yield from anchors
        return
    anchor_spans = [
        (*anchor[0], anchor[-1][0] + seed_words - anchor[0][0]) for anchor in anchors
    ]
    matches = [
        Match(x, x + length, y, y + length, length) for x, y, length in anchor_spans
    ]
    scores, predecessors = find_best_predecessors(matches, gap_cost)
    visited = {-1}
    for i in sorted(range(len(anchors)), key=lambda i: -scores[i]):
        chain_anchors = []
        while i not in visited:
            visited.add(i)
            chain_anchors.append(anchors[i])
            i = predecessors[i]
        if chain_anchors:
            yield [seed for anchor in reversed(chain_anchors) for seed in anchor]


def _extend_matches(
    words: list[int], source: list[int], x: int, y: int
) -> Iterator[Match]:
    """Yield runs of matching words from ``(x, y)`` on, resynchronizing after each mismatch with the fewest edits."""
    while True:
        start_x, start_y = x, y
        while x < len(words) and y < len(source) and words[x] == source[y]:
            x, y = x + 1, y + 1
        if x > start_x:
            yield Match(start_x, x, start_y, y, x - start_x)
        max_dx = len(words) - RESYNC_WORDS - x
        max_dy = len(source) - RESYNC_WORDS - y
        for dx, dy in _SKIPS:
            if dx <= max_dx and dy <= max_dy and words[x + dx] == source[y + dy]:
                if (
                    words[x + dx : x + dx + RESYNC_WORDS]
                    == source[y + dy : y + dy + RESYNC_WORDS]
                ):
                    x, y = x + dx, y + dy
                    break
        else:
            return


def align(words: list[int], source: list[int], chain: Iterable[Seed]) -> list[Match]:
    """Return the runs of matching words along a chain, extending each seed past the last run in both directions."""
    runs, x_end, y_end = [], 0, 0
    for x, y in chain:
        if x_end <= x < len(words) and y_end <= y < len(source):
            left_runs = list(
                _extend_matches(words[x_end:x][::-1], source[y_end:y][::-1], 0, 0)
            )
            runs += (
                Match(x - run.x_end, x - run.x, y - run.y_end, y - run.y, run.equal)
                for run in reversed(left_runs)
            )
            runs += _extend_matches(words, source, x, y)
            x_end, y_end = (runs[-1].x_end, runs[-1].y_end) if runs else (0, 0)
    return runs


def merge_similar_runs(runs: Sequence[Match], min_identity: float) -> list[Match]:
    """Merge adjacent runs when each has enough matching words to offset the cost of the edits between them.

    Every result satisfies ``equal / (equal + edits) >= min_identity``.
    """
    edit_cost = min_identity / (1 - min_identity) if min_identity < 1 else math.inf
    merged_runs = []
    for run in runs:
        score = run.equal
        while merged_runs:
            prev_run, prev_score = merged_runs[-1]
            edits = max(run.x - prev_run.x_end, run.y - prev_run.y_end)
            cost = edits and edits * edit_cost
            if cost > min(score, prev_score):
                break
            merged_runs.pop()
            run = Match(
                prev_run.x, run.x_end, prev_run.y, run.y_end, prev_run.equal + run.equal
            )
            score += prev_score - cost
        merged_runs.append((run, score))
    return [merged_run for merged_run, _ in merged_runs]


def edit_distances(
    words: Sequence[int], source: Sequence[int]
) -> Callable[[int, int], int]:
    """Return a function that gives the edit distance between ``words[:x]`` and ``source[:y]`` for any ``x`` and ``y``.

    Each DP table column is stored as two bit vectors, marking its positive and negative vertical deltas (Myers, 1999).
    """
    word_masks, full_mask = {}, (1 << len(words)) - 1
    for x, word in enumerate(words):
        word_masks[word] = word_masks.get(word, 0) | 1 << x
    v_pos, v_neg = full_mask, 0
    columns = [(v_pos, v_neg)]
    for word in source:
        eq_mask = word_masks.get(word, 0) | v_neg
        diag_zero = ((eq_mask & v_pos) + v_pos ^ v_pos) | eq_mask
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (diag_zero & v_pos) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = diag_zero & h_pos & full_mask
        columns.append((v_pos, v_neg))

    def prefix_distance(x: int, y: int) -> int:
        row_mask = (1 << x) - 1
        return (
            y
            + (columns[y][0] & row_mask).bit_count()
            - (columns[y][1] & row_mask).bit_count()
        )

    return prefix_distance


def _cached_edit_distances(
    cache: deque, words: np.ndarray, source: np.ndarray
) -> Callable[[int, int], int]:
    """Return ``edit_distances``, reusing a cached table if both inputs are prefixes of that table's inputs.

    When both texts repeat a line, every pair of occurrences forms a run, and all are followed by the same words.
    """
    words_key = words.tobytes()
    source_key = source.tobytes()
    for cached_words, cached_source, distance_fn in cache:
        if cached_words.startswith(words_key) and cached_source.startswith(source_key):
            return distance_fn
    cache.appendleft(
        (
            words_key,
            source_key,
            distance_fn := edit_distances(words.tolist(), source.tolist()),
        )
    )
    return distance_fn


def spanned_stretches(
    words: np.ndarray,
    runs: Sequence[Match],
    min_words: int,
    max_edits: Callable,
    firsts: Iterable[int],
    reach: int,
) -> Iterator[Match]:
    """Yield matches of at least ``min_words`` words whose edit distance is within ``max_edits``.

    Each match starts at a run indexed by ``firsts`` and ends at a run at most ``reach`` words later. ``words`` holds
    both the document and the source, and ``runs`` must be sorted by ``y``. A match's ``equal`` is its length minus the
    exact edit distance.
    """
    y_starts = [run.y for run in runs]
    cache = deque(maxlen=_MAX_CACHED_TABLES)
    _, x_ends, _, y_ends, run_lengths = (
        np.array(runs, int).reshape(-1, len(Match._fields)).T.copy()
    )
    max_start = int(x_ends.max(initial=0)) - min_words
    for first_index in firsts:
        first = runs[first_index]
        if first.equal >= min_words:
            yield first
        lookahead = slice(first_index + 1, bisect_right(y_starts, first.y_end + reach))
        if first.x > max_start or lookahead.start >= lookahead.stop:
            continue
        dx = x_ends[lookahead] - first.x_end
        dy = y_ends[lookahead] - first.y_end
        lengths = x_ends[lookahead] - first.x
        # A common prefix or suffix does not affect the edit distance.
        suffix_lengths = np.minimum(run_lengths[lookahead], np.minimum(dx, dy))
        dx, dy = dx - suffix_lengths, dy - suffix_lengths
        (candidates,) = (
            (lengths >= min_words) & (suffix_lengths > 0) & (dx <= reach)
        ).nonzero()
        spans = np.array(
            [
                dx[candidates],
                dy[candidates],
                max_edits(lengths[candidates]),
                candidates + lookahead.start,
            ],
            int,
        )
        if (spans := spans[:, abs(spans[0] - spans[1]) <= spans[2]]).size:
            x_end, y_end = spans[:2].max(axis=1) + (first.x_end, first.y_end)
            distance_fn = _cached_edit_distances(
                cache, words[first.x_end : x_end], words[first.y_end : y_end]
            )
            for dx, dy, allowed_edits, last_index in spans.T.tolist():
                if (edits := distance_fn(dx, dy)) <= allowed_edits:
                    _, x_end, _, y_end, _ = runs[last_index]
                    yield Match(first.x, x_end, first.y, y_end, x_end - first.x - edits)
