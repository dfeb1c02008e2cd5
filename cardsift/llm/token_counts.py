"""Count greedy WordPiece tokens in linear time without materializing them (LinMaxMatch: Song et al., 2021).

The vocabulary is a trie with two roots, one for word-initial pieces and one for continuation pieces. When a character
has no edge, a failure link points to the node for the suffix that remains after popping the longest matching pieces.
Pop counts are precomputed, so counting reads each character once and never backtracks.
"""

import string
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsift.llm.batches import segment_sums, sanitize_utf8, with_kernel_columns
from cardsift.llm.pieces import PieceModel
from cardsift.llm.words import NON_SPACE_PATTERN, Words

CONTINUATION_PREFIX = "##"

_WORD_ROOT, _CONTINUATION_ROOT = 0, 1

# Larger chunks contain more duplicate words, which are tokenized only once.
_CHUNK_BYTES = 8 << 20


class WordPieceAutomaton:
    """A trie storing each node's ``edges`` by character, optional ``failure`` link and ``popped`` piece count."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_ROOT, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_CONTINUATION_ROOT, piece) for piece in continuation_pieces
        }
        self.failure: list[int | None] = [None] * len(self.edges)
        self.popped = [0] * len(self.edges)
        self._link(terminal_nodes)

    @classmethod
    def load(cls, path: str | None = None) -> "WordPieceAutomaton":
        """Load a vocabulary on the driver, from a ``.txt`` list with ``##`` prefixes or a SentencePiece file.

        For SentencePiece, pieces with the word-boundary marker are word-initial and the rest are continuations; single
        characters are both.
        """
        if path and path.endswith(".txt"):
            pieces = Path(path).read_text(encoding="utf-8").split("\n")
            continuations = [
                piece for piece in pieces if piece.startswith(CONTINUATION_PREFIX)
            ]
            return cls(
                set(pieces) - set(continuations),
                (piece.removeprefix(CONTINUATION_PREFIX) for piece in continuations),
            )
        pieces = PieceModel.load(path).ids
        initial_pieces = (
            piece.removeprefix(" ")
            for piece in pieces
            if piece[0] == " " or len(piece) == 1
        )
        return cls(initial_pieces, (piece for piece in pieces if piece[0] != " "))

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            node = self.edges[node].setdefault(char, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Build failure links breadth-first, since each link depends on those of shallower nodes."""
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for char, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _CONTINUATION_ROOT, 1
                    continue
                fallback = self.failure[parent]
                popped = self.popped[parent]
                while fallback is not None and char not in self.edges[fallback]:
                    fallback, popped = (
                        self.failure[fallback],
                        popped + self.popped[fallback],
                    )
                if fallback is not None:
                    self.failure[node], self.popped[node] = (
                        self.edges[fallback][char],
                        popped,
                    )

    def count(self, word: str) -> int:
        """Count a word's pieces using longest-match-first, or return 0 if it cannot be tokenized that way."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, piece_count = _WORD_ROOT, 0
        for char in word:
            while char not in edges[node]:
                node, piece_count = failure[node], piece_count + popped[node]
                if node is None:
                    return 0
            node = edges[node][char]
        while node != _CONTINUATION_ROOT:
            node, piece_count = failure[node], piece_count + popped[node]
            if node is None:
                return 0
        return piece_count


def with_token_counts(docs: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, computed over the full ``text``.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word. There is no word length
    limit; a word that cannot be tokenized counts as one unknown token. Null and empty texts count as 0. Rows are
    processed independently without a shuffle, so duplicate rows get identical counts and empty input stays empty. Other
    columns pass through, except that those named like an output column are overwritten.
    """
    is_non_punctuation = ~np.isin(np.arange(256), list(string.punctuation.encode()))
    continuation_mask = np.outer(is_non_punctuation, is_non_punctuation)

    def count_tokens(texts: pa.Array) -> dict:
        words = Words.split(texts, NON_SPACE_PATTERN, joined=continuation_mask)
        distinct_words, inverse_indices = words.distinct()
        piece_counts = np.fromiter(
            map(automaton.count, distinct_words.to_pylist()), np.int64
        )[inverse_indices]
        unknown_counts = segment_sums(
            (piece_counts == 0).astype(np.int64), words.bounds
        )
        return {
            "n_words": words.counts,
            "n_tokens": segment_sums(piece_counts, words.bounds) + unknown_counts,
            "n_unknown": unknown_counts,
        }

    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_kernel_columns(
        docs, count_tokens, schema, sanitize_utf8(), chunk_bytes=_CHUNK_BYTES
    )
