"""Count tokens exactly, encoding very large documents in parallel as overlapping chunks.

Long texts are split into overlapping chunks, distributed across the cluster and encoded with
offsets. Adjacent chunks are spliced at a shared landmark in their overlap: a point where the tokens
provably match those of the full text (see `tokenizer_files`). If any overlap has no shared
landmark, the text is retried with wider overlaps, in the worst case as a single chunk.
"""

import os
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    count_if,
    every,
    isnotnull,
    isnull,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    try_element_at,
    when,
)

from closebook.llm.corpus import (
    doc_id,
    store,
    materialize_with_metrics,
    valid_utf8_text,
)
from closebook.llm.texts import iter_text_chunks, record_batch
from closebook.llm.tokenizer_files import Landmarks, TokenizerFile
from closebook.operators.rows import union_by_name

WIDENING_FACTOR = 8
_LANDMARKS_TYPE = pa.map_(pa.int64(), pa.int64())


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    chunk_chars: int = 2**15,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 size `n_bytes` and token count `n_tokens`.

    Counts match those of the tokenizer's own library. No BOS, EOS or other special tokens are
    added, so an empty text has zero tokens.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    tokenizer_source = TokenizerFile(tokenizer_file)
    texts = docs.select(doc_id(), valid_utf8_text().alias("text"))
    if not tokenizer_source.load().can_splice():
        return _count_unchunked(texts, tokenizer_source)

    n_bytes = octet_length("text").cast("long")
    is_long = n_bytes > chunk_chars + overlap_chars
    results = [_count_unchunked(texts.filter(~is_long), tokenizer_source)]
    pending, metrics = materialize_with_metrics(
        texts.filter(is_long).withColumns(
            {"n_bytes": n_bytes, "serial": monotonically_increasing_id()}
        ),
        unaligned=count("*"),
    )
    while metrics["unaligned"]:
        encoded = store(
            _encode_chunks(
                _split_into_chunks(pending, chunk_chars, overlap_chars),
                tokenizer_source,
            )
        )
        totals, metrics = materialize_with_metrics(
            _merge_chunk_counts(encoded), unaligned=count_if(~col("aligned"))
        )
        aligned_docs = pending.join(totals.filter("aligned"), "serial")
        results.append(aligned_docs.select("doc_id", "n_bytes", "n_tokens"))
        pending = pending.join(totals.filter("NOT aligned"), "serial", "left_semi")
        overlap_chars *= WIDENING_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)
    return union_by_name(results)


def _count_unchunked(texts: DataFrame, tokenizer_source: TokenizerFile) -> DataFrame:
    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_source.load()
        for batch, batch_texts in iter_text_chunks(batches):
            n_tokens = np.fromiter(
                map(tokenizer.count, batch["text"].to_pylist()), np.int64
            )
            yield record_batch(
                doc_id=batch["doc_id"], n_bytes=batch_texts.sizes, n_tokens=n_tokens
            )

    return texts.mapInArrow(
        count_batch_tokens, "doc_id LONG, n_bytes LONG, n_tokens LONG"
    )


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks every `stride` characters and repartition by chunk."""

    def split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_id, text in zip(
                batch["serial"].to_pylist(), batch["text"], strict=True
            ):
                text = text.as_py()
                starts = range(0, max(len(text) - overlap, 1), stride)
                chunks = [text[start : start + stride + overlap] for start in starts]
                yield record_batch(
                    serial=row_id,
                    number=np.arange(len(chunks)),
                    overlap=overlap,
                    text=chunks,
                )

    schema = "serial LONG, number LONG, overlap LONG, text STRING"
    return (
        texts.select("serial", "text")
        .mapInArrow(split_texts, schema)
        .repartition("serial", "number")
    )


def _encode_chunks(chunks: DataFrame, tokenizer_source: TokenizerFile) -> DataFrame:
    """Return each chunk's `n_tokens` and the landmark maps of its `head` and `tail` overlaps."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_source.load()
        for batch, _ in iter_text_chunks(batches):
            n_tokens, heads, tails = [], [], []
            for row in batch.select(["text", "overlap"]).to_pylist():
                landmarks = tokenizer.landmarks(row["text"])
                overlap = row["overlap"]
                n_tokens.append(landmarks.n_tokens)
                heads.append(_landmarks_in_overlap(landmarks, 0, overlap))
                tails.append(
                    _landmarks_in_overlap(
                        landmarks, len(row["text"]) - overlap, overlap
                    )
                )
            yield record_batch(
                serial=batch["serial"],
                number=batch["number"],
                n_tokens=n_tokens,
                head=pa.array(heads, _LANDMARKS_TYPE),
                tail=pa.array(tails, _LANDMARKS_TYPE),
            )

    schema = "serial LONG, number LONG, n_tokens LONG, head MAP<LONG, LONG>, tail MAP<LONG, LONG>"
    return chunks.mapInArrow(encode_batches, schema)


def _landmarks_in_overlap(
    landmarks: Landmarks, start: int, length: int
) -> Mapping[int, int]:
    """Return token indices of an overlap's landmarks, keyed by packed offsets relative to `start`."""
    starts = landmarks.starts - start
    stops = landmarks.stops - start
    in_overlap = (starts >= 0) & (stops <= length)
    span_keys = (starts[in_overlap] << 32) + stops[in_overlap]
    return dict(
        zip(span_keys.tolist(), landmarks.numbers[in_overlap].tolist(), strict=True)
    )


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum chunk counts into `n_tokens` per text, valid only if all its chunks are `aligned`.

    Each chunk contributes its tokens before the landmark it shares with the next chunk, minus the
    next chunk's tokens before that landmark. The last chunk contributes all of its tokens.
    """
    next_chunks = encoded.selectExpr("serial", "number - 1 AS number", "head")
    chunk_pairs = encoded.drop("head").join(next_chunks, ["serial", "number"], "left")
    landmark = array_min(array_intersect(map_keys("tail"), map_keys("head")))
    spliced_count = try_element_at("tail", landmark) - try_element_at("head", landmark)
    contribution = when(isnull("head"), col("n_tokens")).otherwise(spliced_count)
    return (
        chunk_pairs.select("serial", contribution.alias("share"))
        .groupBy("serial")
        .agg(
            every(isnotnull("share")).alias("aligned"), F.sum("share").alias("n_tokens")
        )
    )
