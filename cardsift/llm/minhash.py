"""Build shingle sets and MinHash signatures, and compare a bounded number of them within a single task."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from cardsift.llm.batches import to_list_array, segment_sums
from cardsift.llm.words import (
    GOLDEN_RATIO_64,
    NON_SPACE_PATTERN,
    Words,
    ngram_hashes,
    mix64,
)

_COORDINATE_BITS = 8
_SHINGLE_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    A pair is a candidate if its signatures, of ``coordinates`` values each, have enough collisions. The threshold keeps
    the false negative rate at or below ``miss_rate`` at exactly ``percent``, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            self.shingle_words >= 1
            and 0 < self.percent <= 100
            and 0 < self.coordinates <= 1 << _COORDINATE_BITS
        ):
            raise ValueError(
                "Shingles need a word, the percentage must be 1 to 100 and the coordinates 1 to 256."
            )

    @property
    def min_collisions(self) -> int:
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf)), 1)

    def links(
        self, overlaps: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= self.percent * (size + other_sizes - overlaps)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""
        words = Words.split(texts, NON_SPACE_PATTERN, lower=True)
        word_hashes = words.hashes()
        ngrams = ngram_hashes(word_hashes, self.shingle_words)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(ngrams[start : end - self.shingle_words + 1])
                yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
            else:
                yield ngram_hashes(word_hashes[start:end], max(end - start, 1))

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature per set. Each entry packs a coordinate with the set's minimum under its permutation."""
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        multipliers = (mix64((coordinates + 1) * GOLDEN_RATIO_64) | 1)[:, None]
        min_hashes = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=row,
                )
        return (min_hashes << _COORDINATE_BITS | coordinates).view(np.int64)

    def sketch(self, texts: pa.Array) -> dict:
        shingle_sets = list(self.shingle_sets(texts))
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "signature": to_list_array(
                self.signatures(shingle_sets).ravel(),
                np.arange(len(shingle_sets) + 1) * self.coordinates,
            ),
        }

    def pack(self, texts: pa.Array) -> dict:
        return {
            "shingles": [
                shingles.view(np.int64) for shingles in self.shingle_sets(texts)
            ]
        }


class _IntersectionCounter:
    """Computes exact intersection sizes. Stores only shingles found in at least two sets, encoded as integer ids."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        self.numbers = shingle_ids[is_shared]
        self.marks = np.zeros(len(doc_freqs), np.int32)
        self.shared = segment_sums(
            is_shared.astype(np.int64), np.cumsum([0, *map(len, shingle_sets)])
        )
        self.bounds = np.append(0, np.cumsum(self.shared))

    def between(self, row: int, candidates: np.ndarray) -> np.ndarray:
        shingle_ids = self.numbers[self.bounds[row] : self.bounds[row + 1]]
        bounds = np.append(0, np.cumsum(self.shared[candidates]))
        indices = np.repeat(
            self.bounds[candidates] - bounds[:-1], self.shared[candidates]
        ) + np.arange(bounds[-1])
        self.marks[shingle_ids] = 1
        overlaps = segment_sums(self.marks[self.numbers[indices]], bounds)
        self.marks[shingle_ids] = 0
        return overlaps.astype(np.int64)


def find_tile_links(
    similarity: SimilarityConfig, min_collisions: int, tile: pa.Table
) -> pa.Table:
    """Return the links ``(a, b)`` that merge components within a tile, at most one per component.

    Each row has ``shingles``, ``prefix`` tokens, a ``component`` and a ``block``. In a two-block tile, only cross-block
    pairs are compared. A row's candidates are the union of its prefix posting lists, excluding its own component.
    Other posting lists are never scanned: their collisions are counted from the candidates' signatures.
    """
    shingle_sets = [
        shingles.values.to_numpy().view(np.uint64) for shingles in tile["shingles"]
    ]
    sizes = np.array([*map(len, shingle_sets)])
    signatures = similarity.signatures(shingle_sets)
    overlaps = _IntersectionCounter(shingle_sets)
    initial_components = tile["component"].to_numpy()
    blocks = tile["block"].to_numpy()
    prefixes = tile["prefix"].combine_chunks()
    tokens, token_ids = np.unique(prefixes.flatten().to_numpy(), return_inverse=True)
    postings = np.zeros((len(tokens), len(shingle_sets)), bool)
    postings[token_ids, prefixes.value_parent_indices().to_numpy()] = True

    components = initial_components.copy()
    is_single_block = blocks.min() == blocks.max()
    for row in np.flatnonzero(blocks == blocks.min()):
        is_eligible = (
            np.arange(len(shingle_sets)) > row
            if is_single_block
            else blocks != blocks[row]
        )
        candidates = np.flatnonzero(
            postings[postings[:, row]].any(axis=0)
            & is_eligible
            & (components != components[row])
        )
        max_overlaps = np.minimum(overlaps.shared[candidates], overlaps.shared[row])
        candidates = candidates[
            similarity.links(max_overlaps, sizes[row], sizes[candidates])
        ]
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= min_collisions
        ]
        if len(candidates):
            matches = candidates[
                similarity.links(
                    overlaps.between(row, candidates), sizes[row], sizes[candidates]
                )
            ]
            components_to_merge = components[np.append(matches, row)]
            components[np.isin(components, components_to_merge)] = (
                components_to_merge.min()
            )
    _, first_rows = np.unique(initial_components, return_index=True)
    relabelled_rows = first_rows[
        components[first_rows] != initial_components[first_rows]
    ]
    return pa.table(
        {"a": initial_components[relabelled_rows], "b": components[relabelled_rows]}
    )
