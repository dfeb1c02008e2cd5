import random
import re
import string
from dataclasses import replace
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardsift.llm.jobs import count_tokens, encode_pieces
from cardsift.llm.pieces import Codec, PieceModel, default_model_path, with_decoded_text
from cardsift.llm.token_counts import WordPieceAutomaton
from cardsift.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    collect_by_id,
    create_documents_df,
    load_sample_texts,
)

SHORT_STRINGS = st.text("abc", min_size=1, max_size=4)


@pytest.fixture(scope="module")
def codec() -> Codec:
    return Codec(PieceModel.load())


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=default_model_path())


def test_document_token_ids_match_sentencepiece_and_round_trip(
    spark, small_tables, tmp_path, library
):
    texts = [*EDGE_CASE_TEXTS, *load_sample_texts(small_tables).values()]
    results = collect_by_id(
        encode_pieces(
            spark,
            write_input_tables(
                tmp_path, documents=create_documents_df(spark, enumerate(texts))
            ),
        )
    )
    for doc_id, text in enumerate(texts):
        assert results[doc_id]["token_ids"] == (
            None if text is None else library.encode(text)
        )
        assert results[doc_id]["round_trips"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n\r\tthein.;<s>=-é日", max_size=80), max_size=6))
def test_token_ids_match_sentencepiece_for_arbitrary_text(codec, library, texts):
    texts = [text.replace("▁", "") for text in texts]
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_literal_word_boundary_marker_and_special_tokens_round_trip(codec):
    texts = ["a▁b", "▁", " <s> </s> <unk> <0x41>", " " * 50, None, ""]
    assert codec.decode(codec.encode(pa.array(texts))) == texts


def test_unigram_model_returns_most_likely_segmentation(codec):
    rng = random.Random(3)
    multichar_pieces = [
        "".join(letters) for size in (2, 3, 4) for letters in product("ab", repeat=size)
    ]
    pieces = ["a", "b", *rng.sample(multichar_pieces, 12)]
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    piece_to_id = {piece: i for i, piece in enumerate(pieces)}
    unigram = Codec(replace(codec.model, ids=piece_to_id, scores=scores, is_bpe=False))

    def get_best_score(word: str) -> float:
        return max(
            (
                scores[piece] + get_best_score(word[len(piece) :])
                for piece in pieces
                if word.startswith(piece)
            ),
            default=0,
        )

    words = [
        "".join(letters)
        for size in range(1, 9)
        for letters in product("ab", repeat=size)
    ]
    for word, ids in zip(words, unigram.segment(words)):
        assert "".join(pieces[token_id] for token_id in ids) == word
        assert sum(scores[pieces[token_id]] for token_id in ids) == pytest.approx(
            get_best_score(word)
        )


def test_invalid_token_ids_decode_to_replacement_character(spark, library):
    hello_ids = library.encode("Hello")
    sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, 0],
        [-1, None, 99_999],
        [library.piece_to_id("<0xFF>")],
    ]
    encoded_df = create_small_dataframe(
        spark, enumerate(sequences), "doc_id int, token_ids array<int>"
    )
    results = collect_by_id(with_decoded_text(encoded_df, PieceModel.load()))
    assert [results[i]["decoded"] for i in range(len(sequences))] == [
        None,
        "",
        "Hello",
        "Hello�",
        "���",
        "�",
    ]


def count_greedy_wordpieces(
    word: str, initial_pieces: set[str], continuations: set[str]
) -> int:
    start, num_pieces = 0, 0
    while start < len(word):
        vocab = continuations if start else initial_pieces
        start = next(
            (
                end
                for end in range(min(len(word), start + 20), start, -1)
                if word[start:end] in vocab
            ),
            None,
        )
        if start is None:
            return 0
        num_pieces += 1
    return num_pieces


@settings(deadline=None, max_examples=300)
@given(
    st.sets(SHORT_STRINGS),
    st.sets(SHORT_STRINGS),
    st.lists(st.text("abc", min_size=1, max_size=12)),
)
def test_automaton_counts_match_greedy_wordpiece(initial_pieces, continuations, words):
    automaton = WordPieceAutomaton(initial_pieces, continuations)
    words += [
        "".join(parts)
        for parts in product(
            sorted(initial_pieces)[:3], *[sorted(continuations)[:4]] * 2
        )
    ]
    expected = [
        count_greedy_wordpieces(word, initial_pieces, continuations) for word in words
    ]
    assert [automaton.count(word) for word in words] == expected


def test_loads_vocabulary_file(tmp_path):
    (tmp_path / "vocab.txt").write_text("[UNK]\na\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    automaton = WordPieceAutomaton.load(str(tmp_path / "vocab.txt"))
    assert [automaton.count(word) for word in ("abcdz", "abcdx", "abcz", "##b")] == [
        4,
        1,
        0,
        0,
    ]


def test_document_token_counts_match_reference_implementation(
    spark, small_tables, tmp_path, codec
):
    continuations = {piece for piece in codec.model.ids if piece[0] != " "}
    initial_pieces = {
        piece.removeprefix(" ")
        for piece in codec.model.ids
        if piece[0] == " " or len(piece) == 1
    }
    punctuation = re.escape(string.punctuation)
    texts = [
        *EDGE_CASE_TEXTS,
        "\U0001fbf0 a\U0001fbf0",
        *load_sample_texts(small_tables).values(),
    ]
    results = collect_by_id(
        count_tokens(
            spark,
            write_input_tables(
                tmp_path, documents=create_documents_df(spark, enumerate(texts))
            ),
        )
    )
    for doc_id, text in enumerate(texts):
        words = re.findall(
            rf"[{punctuation}]|[^{punctuation}\x20\x09-\x0D]+", text or ""
        )
        counts = [
            count_greedy_wordpieces(word, initial_pieces, continuations)
            for word in words
        ]
        assert [*results[doc_id].values()] == [
            doc_id,
            len(words),
            sum(counts) + counts.count(0),
            counts.count(0),
        ]
