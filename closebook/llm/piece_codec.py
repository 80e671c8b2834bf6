"""SentencePiece encoding and decoding of a corpus using vectorised BPE merges (see `merges`).

Token ids match those of the sentencepiece library. They are stored in `ids`, a binary column of
little-endian unsigned 32-bit integers, the format that training jobs read. No shuffle is required.
"""

import os
import re
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from closebook.llm.arrays import sizes_to_offsets, ranges
from closebook.llm.corpus import doc_id
from closebook.llm.merges import MergeTable
from closebook.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from closebook.llm.texts import Texts, iter_text_chunks, map_texts, record_batch

_ID_DTYPE = np.dtype("<u4")
_NUM_CODE_POINTS = 0x110000


def encode_texts(docs: DataFrame, model_file: str | os.PathLike) -> DataFrame:
    """Tokenize rows into `doc_id`, `n_tokens` and `ids`. Empty text yields only BOS and EOS."""
    codec = PieceCodec(model_file)

    def encode(texts: Texts) -> Mapping:
        return _id_columns(codec.encode(texts))

    return map_texts(docs, encode, "n_tokens LONG, ids BINARY")


def decode_ids(encoded: DataFrame, model_file: str | os.PathLike) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    Null decodes to an empty string. An out-of-vocabulary id raises an error.
    """
    codec = PieceCodec(model_file)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids in iter_text_chunks(batches):
            yield record_batch(doc_id=rows["doc_id"], text=codec.decode(ids))

    packed_ids = encoded.select(doc_id(), coalesce("ids", lit(b"")).alias("text"))
    return packed_ids.mapInArrow(decode, "doc_id LONG, text STRING")


def encode_and_decode(docs: DataFrame, model_file: str | os.PathLike) -> DataFrame:
    """Return the `encode_texts` columns plus the round-tripped `decoded` text, in a single pass."""
    codec = PieceCodec(model_file)

    def round_trip(texts: Texts) -> Mapping:
        ids = codec.encode(texts)
        return {**_id_columns(ids), "decoded": codec.decode(ids)}

    return map_texts(docs, round_trip, "n_tokens LONG, ids BINARY, decoded STRING")


def _id_columns(ids: Texts) -> Mapping:
    return {"n_tokens": ids.sizes // _ID_DTYPE.itemsize, "ids": ids.binaries()}


class PieceCodec:
    """Encoder and decoder for a byte-fallback BPE model whose pieces never span multiple words."""

    def __init__(self, model_file: str | os.PathLike):
        model = PieceModel.parse(Path(model_file).read_bytes())
        ids = model.ids_of(NORMAL)
        crosses_words = any(" " in piece.lstrip(" ") for piece in ids)
        if (
            not model.is_plain_bpe
            or crosses_words
            or not set("".join(ids)) <= ids.keys()
        ):
            raise ValueError(
                f"{model_file} is not a plain BPE model with byte fallback"
            )
        self._merges = MergeTable(model)
        self._frame = [model.begin_id, model.end_id]
        self._characters = {
            ord(piece): id_ for piece, id_ in ids.items() if len(piece) == 1
        }
        self._byte_ids = np.array(
            [id_ for _, id_ in sorted(model.ids_of(BYTE).items())]
        )
        surfaces = [_surface_bytes(model, id_) for id_ in range(len(model.pieces))]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_word = np.array([piece.startswith(" ") for piece in model.pieces])

    def encode(self, texts: Texts) -> Texts:
        """Encode each text as packed token ids, applying BPE merges once per distinct word."""
        words, bounds = _split_before_spaces(texts)
        vocabulary, word_ids = words.distinct()
        pieces, offsets = self._merges.apply(*self._symbols(vocabulary))
        counts = np.diff(offsets)[word_ids]
        ids = pieces.astype(_ID_DTYPE)[ranges(offsets[word_ids], counts)]

        text_offsets = sizes_to_offsets(counts)[bounds]
        bos_eos_positions = np.column_stack(
            [text_offsets[:-1], text_offsets[1:]]
        ).ravel()
        output_ids = np.insert(ids, bos_eos_positions, np.tile(self._frame, len(texts)))
        return Texts(
            output_ids.view(np.uint8),
            sizes_to_offsets(np.diff(text_offsets) + 2) * _ID_DTYPE.itemsize,
        )

    def decode(self, packed_ids: Texts) -> pa.Array:
        """Decode packed token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        if (packed_ids.sizes % _ID_DTYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        ids = packed_ids.data.view(_ID_DTYPE)
        surfaces = Texts.of(self._surfaces.take(ids))
        offsets = surfaces.offsets[packed_ids.offsets // _ID_DTYPE.itemsize]

        # Strip the leading space (dummy prefix) added during encoding.
        starts = offsets[:-1][np.diff(offsets) > 0]
        first_pieces = ids[np.searchsorted(surfaces.offsets, starts, "right") - 1]
        spaces = starts[self._opens_word[first_pieces]]
        texts = Texts(
            np.delete(surfaces.data, spaces), offsets - np.searchsorted(spaces, offsets)
        )
        try:
            return texts.binaries().cast(pa.large_string())
        except pa.ArrowInvalid:
            escaped = (
                raw.decode(errors="surrogateescape")
                for raw in texts.binaries().to_pylist()
            )
            cleaned = [re.sub("[\udc80-\udcff]", "�", text) for text in escaped]
            return pa.array(cleaned, pa.large_string())

    def _symbols(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Convert words to character ids, using byte fallback for out-of-vocabulary characters."""
        lookup = np.full(_NUM_CODE_POINTS, -1, np.int32)
        lookup[list(self._characters)] = list(self._characters.values())
        starts = words.character_starts()
        code_points = np.frombuffer(
            words.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_ids = lookup[code_points]

        counts = np.where(char_ids < 0, np.diff(starts), 1)
        symbols = np.repeat(char_ids.astype(np.int64), counts)
        unknown = np.flatnonzero(char_ids < 0)
        symbols[symbols < 0] = self._byte_ids[
            words.data[ranges(starts[unknown], counts[unknown])]
        ]
        return symbols, sizes_to_offsets(counts)[np.searchsorted(starts, words.offsets)]


def _surface_bytes(model: PieceModel, id_: int) -> bytes:
    piece_type = model.kinds[id_]
    piece = model.pieces[id_]
    if piece_type == BYTE:
        return bytes([int(piece.strip("<>"), 16)])
    return {CONTROL: b"", UNKNOWN: model.unknown_surface}.get(
        piece_type, piece.encode()
    )


def _split_before_spaces(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Prepend a space to each non-empty text and split it into words, keeping leading spaces.

    Returns the words and each text's bounds within them.
    """
    unescaped = Texts.of(pc.replace_substring(texts.strings(), SPACE_MARK, " "))
    non_empty = unescaped.sizes > 0
    data = np.insert(unescaped.data, unescaped.offsets[:-1][non_empty], ord(" "))
    offsets = sizes_to_offsets(unescaped.sizes + non_empty)
    is_word_start = data == ord(" ")
    is_word_start[1:] &= data[:-1] != ord(" ")
    is_word_start[offsets[:-1][non_empty]] = True
    starts = np.flatnonzero(is_word_start)
    return Texts(data, np.append(starts, len(data))), np.searchsorted(starts, offsets)
