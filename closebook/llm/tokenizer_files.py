"""A common tokenizer interface for counting tokens and finding safe splice points (landmarks).

Splicing the encodings of two overlapping chunks at a shared landmark gives the encoding of the
combined text. Each implementation documents why this holds for its landmarks.
"""

import os
from abc import ABC, abstractmethod
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tokenizers

from closebook.llm.piece_model import PieceModel


class Landmarks(NamedTuple):
    """An encoding's token count, with the character offsets and token index of each landmark."""

    n_tokens: int
    starts: np.ndarray
    stops: np.ndarray
    numbers: np.ndarray


class Tokenizer(ABC):
    """Wrapper for a library tokenizer, with special tokens, truncation and padding disabled."""

    @abstractmethod
    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""

    @abstractmethod
    def landmarks(self, text: str) -> Landmarks:
        """Encode a chunk of a longer text and return its token count and landmarks."""

    @abstractmethod
    def can_splice(self) -> bool:
        """Return whether splicing at landmarks is guaranteed to be exact for this configuration."""


class PieceTokenizer(Tokenizer):
    """Tokenizer backed by a SentencePiece model.

    Every token is a landmark except the first, which is affected by the chunk boundary.

    A sequence of pieces is the BPE encoding of its text if each adjacent pair is the encoding of
    its own text, because the first merge across a boundary would also occur in that pair alone.
    After splicing at a shared token, every adjacent pair comes from a valid encoding, so the full
    sequence is valid too.
    """

    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def landmarks(self, text: str) -> Landmarks:
        offsets = self._processor.encode_as_offset_mapping(text)["offsets"]
        starts, stops = np.fromiter(offsets, np.dtype((np.int64, 2)), len(offsets)).T
        token_indices = np.flatnonzero((0 < starts) & (starts < stops))
        return Landmarks(
            len(offsets), starts[token_indices], stops[token_indices], token_indices
        )

    def can_splice(self) -> bool:
        return PieceModel.parse(self._processor.serialized_model_proto()).is_plain_bpe


class WordTokenizer(Tokenizer):
    """Tokenizer backed by Hugging Face `tokenizers`. Landmarks are single spaces at word boundaries.

    Words are encoded independently, and a split at a space between two alphanumeric characters
    depends on no wider context, so the tokens on the two sides are independent of each other.
    """

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def landmarks(self, text: str) -> Landmarks:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        boundaries = [
            (stop, index)
            for index, (_, stop) in enumerate(encoding.offsets[:-1])
            if word_ids[index] != word_ids[index + 1]
            and text[stop : stop + 1] == " "
            and text[stop - 1 : stop].isalnum()
            and text[stop + 1 : stop + 2].isalnum()
        ]
        space_offsets, token_indices = np.array(boundaries, np.int64).reshape(-1, 2).T
        return Landmarks(len(encoding), space_offsets, space_offsets + 1, token_indices)

    def can_splice(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        spans_words = any(" " in token.content for token in added_tokens)
        return self._tokenizer.pre_tokenizer is not None and not spans_words


class TokenizerFile:
    """A tokenizer file that is read on the driver and shipped to executors with the tasks."""

    _KINDS = {".model": PieceTokenizer, ".json": WordTokenizer}

    def __init__(self, path: str | os.PathLike):
        path = Path(path)
        if path.suffix not in self._KINDS:
            raise ValueError(
                f"{path} is neither a sentencepiece .model nor a tokenizers .json"
            )
        self._kind = self._KINDS[path.suffix]
        self._content = path.read_bytes()

    def load(self) -> Tokenizer:
        """Instantiate the tokenizer in the calling process."""
        return self._kind(self._content)
