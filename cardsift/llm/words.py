"""Vectorized word splitting, word hashing and n-gram hashing over the UTF-8 bytes of an Arrow array."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Word patterns. Both treat all non-ASCII characters alike, so matching bytes is equivalent to matching code points.
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects every output bit."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> 31)) * multiplier
    return values ^ (values >> 31)


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def unflatten_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Rebuild an Arrow binary array from the output of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at ``bounds[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls,
        texts: pa.Array,
        pattern: str,
        lower: bool = False,
        joined: np.ndarray | None = None,
    ) -> "Words":
        """Split texts into runs of bytes that match ``pattern``, optionally lowercasing A-Z.

        If given, ``joined[a, b]`` also controls whether byte ``b`` can continue a word after byte ``a``.
        """
        data, offsets = flatten_bytes(texts)
        data = data.lower() if lower else data
        matches = re.compile(pattern.encode(), re.DOTALL).match
        in_word = np.frombuffer(
            data.translate(bytes(bool(matches(bytes([byte]))) for byte in range(256))),
            bool,
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        if joined is not None and data:
            continues_word[1:-1] &= joined.ravel()[
                np.ndarray(len(data) - 1, ">u2", data, strides=(1,))
            ]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within a single text."""
        return np.flatnonzero(
            np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))
            >= window_size
        )

    def as_arrow(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return unflatten_bytes(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        encoded = self.as_arrow().dictionary_encode()
        return encoded.dictionary.cast(
            pa.large_string()
        ), encoded.indices.to_numpy().astype(np.intp)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its bytes."""
        lengths = self.ends - self.starts
        chunks = sliding_uint64(self.data)
        hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            chunk = (
                chunks[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = np.flatnonzero(lengths > offset + 8)
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of ``ngram_size`` consecutive hashes, including windows that cross text boundaries."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = np.full(count, ngram_size, np.uint64)
    for offset in range(ngram_size):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``window_size`` hashes, taking the leftmost on ties.

    The selection depends only on the window, so identical passages select the same fingerprints wherever they occur.
    """
    window_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        span = span + step
    return (window_min & LOW_BYTE_MASKS[4]).astype(np.intp)
