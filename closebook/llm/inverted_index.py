"""A positional inverted index on shared storage, with phrase and proximity search.

The index is partitioned by document: each segment holds the postings for a few megabytes of text.
This bounds the posting list of even the most frequent term, and lets each segment be searched
independently.

Terms are runs of digits, letters and non-ASCII bytes, with ASCII letters lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from closebook.llm.arrays import sizes_to_offsets
from closebook.llm.corpus import row_key, store, valid_utf8_text
from closebook.llm.phrases import Phrases, extract_terms
from closebook.llm.texts import Texts, iter_text_chunks, record_batch
from closebook.operators.rows import union_by_name

SEGMENT_BYTES = 4 * 2**20
QUERY_BLOCK_BYTES = 4 * 2**20

# Each segment has one row per term, with the term's word `positions` in the segment, plus one row
# with a null term that lists the segment's `documents` in order.
_ROW_KEY_TYPE = "STRUCT<doc_id: LONG, text_hash: LONG>"
_INDEX_SCHEMA = (
    "segment LONG, term STRING, positions ARRAY<INT>,"
    f" documents ARRAY<STRUCT<row_key: {_ROW_KEY_TYPE}, n_words: LONG>>"
)


class InvertedIndex:
    """Positional postings for every word in a corpus."""

    def __init__(self, entries_df: DataFrame):
        self._entries = entries_df

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        location: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> InvertedIndex:
        """Index all rows without a shuffle.

        Writes to a new directory at `location`, or to a scratch table if none is given.
        """
        texts_df = docs.select(row_key(), valid_utf8_text().alias("text"))
        entries_df = texts_df.mapInArrow(
            partial(_build_postings, segment_bytes), _INDEX_SCHEMA
        )
        if location is None:
            return cls(store(entries_df))
        entries_df.write.parquet(location, compression="zstd")
        return cls.open(docs.sparkSession, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> InvertedIndex:
        """Load an index previously written to `location`."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(location))

    def documents(self) -> DataFrame:
        """Return each indexed row's `segment`, position in it (`entry`), `row_key` and `n_words`."""
        exploded_df = self._entries.filter("term IS NULL").select(
            "segment", posexplode("documents").alias("entry", "document")
        )
        return exploded_df.select("segment", "entry", "document.*")

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find the phrases of `items` (`item_id`, `text`) in the indexed documents.

        A phrase is any `window` consecutive words of an item, or the entire item if it is shorter.
        It matches where a document contains its words in order, with up to `slop` intervening
        words. Returns the document's `segment`, `entry` and `row_key`, the `item_id`, and the word
        range [`start`, `stop`) covered by overlapping matches.

        Items are sent to the segments in blocks of about `block_bytes`, with one search per block.
        """
        texts_df = items.select("item_id", valid_utf8_text().alias("text")).distinct()
        total_bytes = texts_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
        num_blocks = math.ceil(total_bytes / block_bytes)
        block_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        return union_by_name(
            store(
                self._search_block(texts_df.filter(block_col == block_id), window, slop)
            )
            for block_id in range(num_blocks)
        )

    def _search_block(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        block = items.toArrow()
        item_ids = block["item_id"].combine_chunks()
        phrases = Phrases(Texts.of(block["text"]), window, slop)
        terms = pa.table(
            {"term": phrases.terms, "number": np.arange(len(phrases.terms))}
        )
        query_terms_df = items.sparkSession.createDataFrame(
            terms, "term STRING, number LONG"
        )

        def search_segment(segment: pa.Table) -> pa.Table:
            postings = segment.select(["number", "positions"]).drop_null()
            row_keys, n_words = (
                segment["documents"].combine_chunks().flatten().flatten()
            )
            doc_offsets = sizes_to_offsets(n_words.to_numpy())
            item_indices, doc_indices, starts, stops = phrases.find(
                postings, doc_offsets
            )
            matches = record_batch(
                segment=segment["segment"][0].as_py(),
                entry=doc_indices.astype(np.int32),
                row_key=row_keys.take(doc_indices),
                item_id=item_ids.take(item_indices),
                start=starts - doc_offsets[doc_indices],
                stop=stops - doc_offsets[doc_indices],
            )
            return pa.table(matches)

        schema = (
            f"segment LONG, entry INT, row_key {_ROW_KEY_TYPE},"
            f" item_id {dict(items.dtypes)['item_id']}, start LONG, stop LONG"
        )
        return (
            self._entries.join(broadcast(query_terms_df), "term", "left")
            .filter("number IS NOT NULL OR term IS NULL")
            .drop("term")
            .groupBy("segment")
            .applyInArrow(search_segment, schema)
        )


def _build_postings(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for chunk_index, (batch, texts) in enumerate(
        iter_text_chunks(batches, segment_bytes)
    ):
        words, _, doc_offsets = extract_terms(texts)
        terms, term_ids = words.distinct()
        positions = np.sort((term_ids << 32) + np.arange(len(term_ids))).astype(
            np.int32
        )
        posting_offsets = sizes_to_offsets(
            np.bincount(term_ids, minlength=len(terms) + 1)
        )
        documents = pa.StructArray.from_arrays(
            [batch["row_key"], np.diff(doc_offsets)], ["row_key", "n_words"]
        )
        doc_list_offsets = np.append(np.zeros(len(terms) + 1, np.int32), len(batch))
        yield record_batch(
            segment=(partition_id << 32) + chunk_index,
            term=pa.concat_arrays([terms.strings(), pa.nulls(1, pa.large_string())]),
            positions=pa.ListArray.from_arrays(posting_offsets, positions),
            documents=pa.ListArray.from_arrays(doc_list_offsets, documents),
        )
