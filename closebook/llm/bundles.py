"""Passes over a corpus that exchange far more fingerprints than it has documents.

The corpus is stored once, in bundles of a few megabytes. In a pass, each bundle sends its distinct
fingerprints to the shards that own them; a shard compares what it gets, and its replies are joined
back to the bundles. So a string that is in a third of all documents still costs its shard only a
record or two per bundle. Records travel in parcels, one row per sender and target, since a row of
their own would be several times their size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, monotonically_increasing_id

from closebook.llm.arrays import is_run_start
from closebook.llm.corpus import doc_id, materialize_with_metrics, valid_utf8_text
from closebook.llm.texts import Texts, iter_text_chunks, record_batch

MESSAGE_SCHEMA = "target LONG, sender LONG, contents BINARY"
BUNDLE_BYTES = 4 * 2**20
RECORDS_PER_SHARD = 2**20


class Bundle(NamedTuple):
    """Some whole documents, and the replies that were addressed to them."""

    number: int
    doc_ids: pa.Array
    texts: Texts
    replies: pa.Array | None


class BundledCorpus:
    """A corpus on shared storage, one compressed row per bundle.

    Positions in a bundle stay valid whichever tasks are run again.
    """

    def __init__(self, docs: DataFrame, bundle_bytes: int):
        def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, texts in iter_text_chunks(batches, bundle_bytes):
                yield record_batch(
                    documents=[_serialize_compressed(rows)], n_bytes=len(texts.data)
                )

        packed = docs.select(doc_id(), valid_utf8_text().alias("text")).mapInArrow(
            pack, "documents BINARY, n_bytes LONG"
        )
        numbered = packed.withColumn("target", monotonically_increasing_id())
        self._rows, measured = materialize_with_metrics(
            numbered, n_bytes=F.sum("n_bytes")
        )
        self.n_bytes: int = measured["n_bytes"]

    def visit(
        self,
        work: Callable[[Bundle], Iterable[pa.RecordBatch]],
        schema: str,
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """The rows that `work` makes of each bundle and its `replies` (`target`, `contents`)."""

        def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(len(batch)):
                    yield from work(_opened(batch.slice(index, 1)))
                    pa.default_memory_pool().release_unused()

        rows = self._rows
        if replies is not None:
            inboxes = replies.groupBy("target").agg(
                collect_list("contents").alias("replies")
            )
            rows = rows.join(inboxes, "target", "left")
        return rows.mapInArrow(apply, schema)


def shard_count(records: float) -> int:
    """The number of shards that keeps each of them small."""
    return max(1, math.ceil(records / RECORDS_PER_SHARD))


def assign_shards(fingerprints: np.ndarray, shards: int) -> np.ndarray:
    """The shard that owns each 64-bit fingerprint."""
    return (((fingerprints >> 32) * shards) >> 32).astype(np.int64)


def pack_messages(
    records: np.ndarray, targets: np.ndarray, sender: int = 0
) -> pa.RecordBatch:
    """Records of a fixed width, packed into one row for each of their targets."""
    order = np.argsort(targets, kind="stable")
    firsts = np.flatnonzero(is_run_start(targets[order]))
    offsets = np.append(firsts, len(order)) * records.itemsize
    contents = (
        Texts(records[order].view(np.uint8), offsets).binaries().cast(pa.binary())
    )
    return record_batch(target=targets[order[firsts]], sender=sender, contents=contents)


def unpack_messages(
    contents: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """The records of some parcels."""
    return Texts.of(contents).data.view(dtype)


def reply_by_shard(
    sent: DataFrame,
    dtype: np.dtype,
    answer: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Parcels of the (replies, targets) that `answer` gives to each shard's (records, senders)."""

    def apply(shard: pa.Table) -> pa.Table:
        contents = Texts.of(shard["contents"])
        senders = np.repeat(
            shard["sender"].to_numpy(), contents.sizes // dtype.itemsize
        )
        return pa.table(pack_messages(*answer(contents.data.view(dtype), senders)))

    return sent.groupBy("target").applyInArrow(apply, MESSAGE_SCHEMA)


def _serialize_compressed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _opened(row: pa.RecordBatch) -> Bundle:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    docs = pa.ipc.open_stream(
        row["documents"][0].as_py(), options=options
    ).read_next_batch()
    replies = row["replies"].flatten() if "replies" in row.schema.names else None
    return Bundle(
        row["target"][0].as_py(), docs["doc_id"], Texts.of(docs["text"]), replies
    )
