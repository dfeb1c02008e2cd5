"""SentencePiece encoding (using shared-prefix Viterbi search) and decoding.

Each task segments only the distinct words in its texts. Processing them in sorted order is a depth-first traversal of
their trie, so the Viterbi states of a prefix are reused by all subsequent words that share it.

For a unigram model, a path's score is the sum of its pieces' log probabilities. A BPE model has merge ranks instead,
which cannot be meaningfully summed. However, a sequence of pieces is the BPE encoding if and only if each adjacent
pair, encoded in isolation, yields the same two pieces. Restricting the search to those transitions therefore
reproduces the model's token ids.
"""

import math
import operator
import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from sys import intern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cardsift.errors import ConfigurationError
from cardsift.llm.batches import to_list_array, sanitize_utf8, with_kernel_columns
from cardsift.llm.words import Words, unflatten_bytes, flatten_bytes

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"
REPLACEMENT_CHAR = "�"

_MAX_CACHED_PAIRS = 300_000
_MAX_CACHED_IDS = 2_000_000


def default_model_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "Name a tokenizer file, or set TOKENIZER_DIR to a folder with "
            + DEFAULT_MODEL_FILE
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with the word boundary marker stored as a space. ``spellings`` maps each id to its decoded bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: Sequence[int]
    spellings: Sequence[bytes]
    is_bpe: bool

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a SentencePiece model file on the submitting machine. The model must be lossless."""
        processor = SentencePieceProcessor(model_file=path or default_model_path())
        ids, byte_ids, token_bytes = {}, {}, []
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id).replace(WORD_BOUNDARY_MARKER, " ")
            if processor.is_byte(token_id):
                byte_ids[int(piece[1:-1], 16)] = token_id
                token_bytes.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                token_bytes.append(
                    REPLACEMENT_CHAR.encode() if processor.is_unknown(token_id) else b""
                )
            else:
                ids[piece] = token_id
                token_bytes.append(piece.encode())
        probe = "Ａ  ﬁ\t"
        if (
            len(byte_ids) < 256
            or processor.normalize(probe).replace(WORD_BOUNDARY_MARKER, " ")
            != " " + probe
        ):
            raise ValueError(
                "Only models with byte fallback, a leading word mark and no normalization are supported."
            )
        scores = {
            piece: processor.get_score(token_id) for piece, token_id in ids.items()
        }
        is_bpe = all(score.is_integer() for score in scores.values())
        return cls(
            ids, scores, [byte_ids[byte] for byte in range(256)], token_bytes, is_bpe
        )


class Codec:
    """Encoder and decoder for one model, with its lookup tables and caches."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.prefixes = {
            piece[:end] for piece in model.ids for end in range(1, len(piece) + 1)
        }
        self.fallback_score = min(model.scores.values()) - 10
        self.spellings = pa.array(
            [*model.spellings, REPLACEMENT_CHAR.encode()], pa.large_binary()
        )
        # Split words at boundaries that no piece can span: before a word boundary marker and around most punctuation.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for left, right in {
            pair for piece in model.ids for pair in pairwise(piece.encode())
        }:
            self.joined[left, right] = True
        self._neighbours: dict[tuple[str, str], bool] = {}
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to ``left + right`` in rank order yields the same two pieces."""
        symbols = list(left + right)
        get_rank = self.model.scores.get
        while len(symbols) > 1:
            ranks = [
                get_rank(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_rank := max(ranks)) == -math.inf:
                break
            i = ranks.index(best_rank)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])

    def _advance(self, char: str, states: list[tuple]) -> tuple:
        """Compute the Viterbi state after appending ``char``, given the states of all shorter prefixes.

        A state holds the best score, the last piece on the best path, and the suffixes that can still become a piece.
        """
        scores = self.model.scores
        is_bpe = self.model.is_bpe
        suffixes = [
            extended
            for suffix in states[-1][2]
            if (extended := suffix + char) in self.prefixes
        ]
        suffixes.append(char)
        best_score, best_piece = -math.inf, char
        for piece in suffixes:
            if piece not in scores and piece != char:
                continue
            score, previous, _ = states[-len(piece)]
            if is_bpe:
                if (allowed := self._neighbours.get((previous, piece))) is None:
                    allowed = self._neighbours[intern(previous), intern(piece)] = (
                        self._stay_apart(previous, piece)
                    )
                if allowed:
                    return score, piece, suffixes
            elif (score := score + scores.get(piece, self.fallback_score)) > best_score:
                best_score, best_piece = score, piece
        return best_score, best_piece, suffixes

    def _trace_back(self, states: list[tuple]) -> list[int]:
        ids, end = [], len(states) - 1
        while end:
            piece = states[end][1]
            if piece in self.model.ids:
                ids.append(self.model.ids[piece])
            else:
                ids += (self.model.byte_ids[byte] for byte in reversed(piece.encode()))
            end -= len(piece)
        return ids[::-1]

    def segment(self, words: Sequence[str]) -> list[list[int]]:
        """Return each word's token ids. ``states`` holds the Viterbi states from the trie root to the current node."""
        word_ids, states, prev_word = [[]] * len(words), [(0.0, "", [])], ""
        for index in sorted(range(len(words)), key=words.__getitem__):
            word = words[index]
            prefix_len = next(
                (i for i, (old, new) in enumerate(zip(prev_word, word)) if old != new),
                len(prev_word),
            )
            del states[prefix_len + 1 :]
            for char in word[prefix_len:]:
                states.append(self._advance(char, states))
            word_ids[index], prev_word = self._trace_back(states), word
            if len(self._neighbours) > _MAX_CACHED_PAIRS:
                self._neighbours.clear()
        return word_ids

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, using a bounded cache of words seen earlier in the task."""
        if len(self._word_ids.values) > _MAX_CACHED_IDS:
            self._words, self._word_ids = self._words[:0], self._word_ids[:0]
        cache_indices = pc.index_in(words, self._words)
        new_words = words.filter(cache_indices.is_null())
        new_indices = pa.array(
            np.arange(len(new_words), dtype=np.int32) + len(self._words)
        )
        self._words = pa.concat_arrays([self._words, new_words])
        new_ids = pa.array(self.segment(new_words.to_pylist()), self._word_ids.type)
        self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return self._word_ids.take(
            pc.replace_with_mask(cache_indices, cache_indices.is_null(), new_indices)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        words = Words.split(prefixed_texts, ".", joined=self.joined)
        distinct_words, inverse_indices = words.distinct()
        ids = self._ids_of(distinct_words).take(inverse_indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[words.bounds], texts.is_null()
        )

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        unk_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        data, offsets = flatten_bytes(
            self.spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        bounds = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        texts = zip(
            unflatten_bytes(data, offsets[bounds]).to_pylist(),
            id_lists.is_valid().to_pylist(),
        )
        return [
            text.decode(errors="replace").removeprefix(" ") if is_valid else None
            for text, is_valid in texts
        ]


def with_piece_ids(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text`` without control tokens.

    If ``verify`` is set, also add ``round_trips``, which indicates whether decoding the ids reproduces the text.

    Out-of-vocabulary characters use byte fallback. So does a literal word boundary marker, which SentencePiece itself
    would convert to a space, so every text round-trips exactly. Null text gives null, and empty text an empty array.
    Ties between unigram paths are broken by the longest last piece. Rows are encoded independently and without a
    shuffle, so duplicate rows get identical ids and empty input gives empty output. Existing columns with the same
    names as the outputs are overwritten; other columns are preserved.
    """
    codec = Codec(model)

    def encode_batch(texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        verification = (
            {"round_trips": [*map(operator.eq, codec.decode(ids), texts.to_pylist())]}
            if verify
            else {}
        )
        return {"token_ids": ids} | verification

    schema = (
        "token_ids array<int>, round_trips boolean"
        if verify
        else "token_ids array<int>"
    )
    return with_kernel_columns(docs, encode_batch, schema, sanitize_utf8())


def with_decoded_text(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, overwriting any existing column with that name.

    Null input gives null. Control tokens are skipped; unknown or null ids and invalid byte sequences decode to U+FFFD.
    """
    codec = Codec(model)
    return with_kernel_columns(
        docs, lambda ids: {"decoded": codec.decode(ids)}, "decoded string", "token_ids"
    )
