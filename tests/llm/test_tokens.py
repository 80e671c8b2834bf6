"""Tests that token counts and SentencePiece IDs match the reference tokenizer libraries."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from closebook.llm.piece_codec import PieceCodec, decode_ids, encode_texts
from closebook.llm.texts import Texts
from closebook.llm.token_counts import count_tokens
from tests.comparison import assert_rows
from tests.llm.brute_force import utf8
from tests.llm.corpora import EDGE_CASE_TEXTS, edge_case_rows, documents, random_text

# Repeated characters and strings without spaces, where a chunk boundary shifts all later tokens.
PATHOLOGICAL_TEXTS = [
    "x" + " " * 2001 + "y",
    "b" + "a" * 2500,
    "ha" * 900 + " " + "-" * 777 + "=" * 301,
    random_text(1, 600).replace(" ", ""),
    "\N{MATHEMATICAL FRAKTUR CAPITAL U}" * 500,
    " ".join(filter(None, EDGE_CASE_TEXTS)) * 5,
]


@pytest.fixture(scope="module")
def library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def codec(piece_model) -> PieceCodec:
    return PieceCodec(piece_model)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_token_counts_match_full_text_counts(
    spark, tokenizer_dir, library, name
):
    path = str(tokenizer_dir / name)
    hf_tokenizer = Tokenizer.from_file(path) if name.endswith(".json") else None

    def count_reference_tokens(text: str) -> int:
        if hf_tokenizer:
            return len(hf_tokenizer.encode(text, add_special_tokens=False))
        return len(library.encode(text))

    rows = [*edge_case_rows(), *enumerate(PATHOLOGICAL_TEXTS)]
    assert_rows(
        count_tokens(documents(spark, rows), path, chunk_chars=101, overlap_chars=20),
        [
            (doc_id, len(utf8(text)), count_reference_tokens(text or ""))
            for doc_id, text in rows
        ],
    )


def test_dataframe_round_trip_matches_sentencepiece(spark, piece_model, library):
    rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    expected = [
        (doc_id, library.encode(text, add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    encoded_df = encode_texts(documents(spark, edge_case_rows()), piece_model)
    assert_rows(
        encoded_df,
        [(doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected],
    )
    assert_rows(
        decode_ids(encoded_df, piece_model),
        [(doc_id, library.decode(ids)) for doc_id, ids in expected],
    )


def assert_encoding_matches_library(codec, library, texts: list[str]) -> None:
    expected = [
        pack_token_ids(library.encode(text, add_bos=True, add_eos=True))
        for text in texts
    ]
    assert (
        codec.encode(Texts.of(pa.array(texts, pa.string()))).binaries().to_pylist()
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text(" ▁\nathein-=.é", max_size=80)))
def test_encoding_arbitrary_text_matches_sentencepiece(codec, library, texts):
    assert_encoding_matches_library(codec, library, texts)


def test_encoding_long_words_and_repeated_characters_matches_sentencepiece(
    codec, library
):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=100_000))
    char_runs = [f"{char * count}x" for char in " -a" for count in range(300)]
    assert_encoding_matches_library(
        codec, library, [long_word, " " * 100_000, *PATHOLOGICAL_TEXTS, *char_runs]
    )


@settings(deadline=None, max_examples=300)
@given(
    sequences=st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705))
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library, sequences):
    ids = Texts.of(
        pa.array([pack_token_ids(sequence) for sequence in sequences], pa.binary())
    )
    assert codec.decode(ids).to_pylist() == [
        library.decode(sequence) for sequence in sequences
    ]


def test_rejects_unsupported_tokenizer_files(spark, tmp_path):
    (tmp_path / "empty.model").touch()
    with pytest.raises(ValueError, match="not a plain BPE"):
        PieceCodec(tmp_path / "empty.model")
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), tmp_path / "ranks.txt")
