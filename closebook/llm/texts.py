"""Store texts in a contiguous byte array and map functions over a corpus in bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from closebook.llm.arrays import bounded_slices, sizes_to_offsets, ranges
from closebook.llm.corpus import doc_id, valid_utf8_text

# Bytes of text that a task processes at a time. A larger document is processed whole.
CHUNK_BYTES = 2**20


class Texts:
    """Byte strings stored contiguously. String i is `data[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> Texts:
        """Create an instance from an Arrow string or binary column, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """Each text's length in bytes."""
        return np.diff(self.offsets)

    def binaries(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        return self._as_arrow(pa.large_binary())

    def strings(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow string array. They must be valid UTF-8."""
        return self._as_arrow(pa.large_string())

    def in_range(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in the ASCII range `first` to `last`, inclusive."""
        return (self.data >= ord(first)) & (self.data <= ord(last))

    def character_starts(self) -> np.ndarray:
        """Return the byte offset of each UTF-8 character, followed by the end offset."""
        return np.append(np.flatnonzero(self.data & 0xC0 != 0x80), len(self.data))

    def case_folded(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data | self.in_range("A", "Z").view(np.uint8) * 32, self.offsets
        )

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> Texts:
        """Extract the given byte ranges from `data`. The ranges may overlap."""
        return Texts(
            self.data[ranges(starts, stops - starts)], sizes_to_offsets(stops - starts)
        )

    def wrapped(self, prefix: bytes, suffix: bytes) -> Texts:
        """Add `prefix` and `suffix` to each text."""
        prefix, suffix, separator = (
            pa.scalar(x, pa.large_binary()) for x in (prefix, suffix, b"")
        )
        return Texts.of(
            pc.binary_join_element_wise(prefix, self.binaries(), suffix, separator)
        )

    def joined(self, bounds: np.ndarray) -> Texts:
        """Join the texts between consecutive `bounds` with spaces."""
        groups = pa.LargeListArray.from_arrays(bounds, self.binaries())
        return Texts.of(pc.binary_join(groups, pa.scalar(b" ", pa.large_binary())))

    def distinct(self) -> tuple[Texts, np.ndarray]:
        """Return the distinct texts in order of appearance, and each text's index into them."""
        encoded = self.binaries().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy().astype(np.int64)

    def split(self, mask: np.ndarray) -> SplitTexts:
        """Split each text into the maximal runs of bytes where `mask` is true."""
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        boundaries = self.offsets[(self.offsets > 0) & (self.offsets < len(mask))]
        is_start[boundaries], is_end[boundaries - 1] = (
            mask[boundaries],
            mask[boundaries - 1],
        )
        starts = np.flatnonzero(is_start)
        stops = np.flatnonzero(is_end) + 1
        parts = Texts(self.data[mask], sizes_to_offsets(stops - starts))
        return SplitTexts(parts, starts, np.searchsorted(starts, self.offsets))

    def words(self) -> SplitTexts:
        """Split each text on ASCII whitespace."""
        return self.split((self.data != ord(" ")) & ~self.in_range("\t", "\r"))

    def _as_arrow(self, data_type: pa.DataType) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(data_type, len(self), buffers)


class SplitTexts(NamedTuple):
    """Substrings and their start offsets. Text i has the parts at `bounds[i]:bounds[i + 1]`."""

    parts: Texts
    starts: np.ndarray
    bounds: np.ndarray


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield rows and their `text` column in chunks of about `chunk_bytes`, never splitting a text."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice], Texts.of(batch["text"][row_slice])
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    func: Callable[[Texts], Mapping],
    schema: str,
    key: Column | None = None,
) -> DataFrame:
    """Return each document's `key` (`doc_id` by default) and the columns computed by `func`."""
    keyed_docs = docs.select(
        doc_id() if key is None else key, valid_utf8_text().alias("text")
    )
    key_name, key_type = keyed_docs.dtypes[0]

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            yield record_batch(**{key_name: batch[key_name]}, **func(texts))

    return keyed_docs.mapInArrow(map_batches, f"{key_name} {key_type}, {schema}")


def record_batch(**columns) -> pa.RecordBatch:
    """Build an Arrow record batch for Spark, expanding plain integers to constant long columns."""
    n_rows = next(
        len(column) for column in columns.values() if not isinstance(column, int)
    )
    return pa.record_batch(
        {
            name: np.full(n_rows, column) if isinstance(column, int) else column
            for name, column in columns.items()
        }
    )
