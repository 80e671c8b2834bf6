"""Document quality scoring with a line-level conditional random field (see `crf`).

Each line is classified as good or bad from its own features and its neighbours' features and
labels. A document's score is the length-weighted mean probability that its lines are good.

Training labels are per document, and each line inherits its document's label. A sequence from a
single document would have no label transitions, so training sequences concatenate passages from
several documents. This lets the model detect low-quality spans within otherwise good text.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from closebook.llm.arrays import (
    GOLDEN_RATIO_64,
    has_equal_neighbour,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    is_run_start,
    segment_sums,
    window_hashes,
)
from closebook.llm.corpus import doc_id, valid_utf8_text
from closebook.llm.crf import LinearChainCRF
from closebook.llm.texts import (
    SplitTexts,
    Texts,
    iter_text_chunks,
    map_texts,
    record_batch,
)

MIN_SCORE = 0.3
PASSAGE_LINES = 8
PASSAGES_PER_CHAIN = 4

_NUM_FEATURES = 14


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 10_000,
) -> LinearChainCRF:
    """Fit the model to `labels` (`doc_id`, `quality` 0 or 1) on a bounded, deterministic sample.

    Samples up to `max_passages` passages from anywhere in up to `max_documents` labelled
    documents. Null, invalid and conflicting labels are ignored. If there are no labels, the model
    predicts a probability of 0.5 for every line.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy(doc_id())
        .agg(
            F.min("quality").cast("long").alias("label"),
            F.max("quality").alias("greatest"),
        )
        .filter("label = greatest")
    )
    sampled_labels = (
        valid_labels.orderBy(xxhash64("doc_id"))
        .limit(max_documents)
        .select("doc_id", "label")
    )
    labelled_docs = docs.select(doc_id(), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    passages = (
        labelled_docs.select("doc_id", "label", valid_utf8_text().alias("text"))
        .mapInArrow(
            _list_passages, "doc_id LONG, line LONG, label LONG, features BINARY"
        )
        .orderBy(xxhash64("doc_id", "line"), "features")
        .limit(max_passages)
        .toArrow()
    )
    packed = Texts.of(passages["features"])
    features = packed.data.view(np.float32).reshape(-1, _NUM_FEATURES)
    offsets = packed.offsets // (_NUM_FEATURES * features.itemsize)
    line_labels = np.repeat(passages["label"].to_numpy(), np.diff(offsets))
    sequence_offsets = np.append(offsets[:-1:PASSAGES_PER_CHAIN], offsets[-1])
    return LinearChainCRF.fit(
        features.astype(np.float64), line_labels, sequence_offsets
    )


def score_documents(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each row's `doc_id` and a quality `score` in [0, 1].

    The score depends only on the document's own full text. Blank documents score 0.
    """

    def score(texts: Texts) -> Mapping[str, np.ndarray]:
        return {"score": _score_texts(model, texts)}

    return map_texts(docs, score, "score DOUBLE")


def score_lines(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each row's `doc_id` and non-empty `lines`, with their `text` and `good` probability."""

    def score(texts: Texts) -> Mapping[str, pa.Array]:
        lines, features, _ = _extract_line_features(texts)
        good_probs = model.marginals(features, lines.bounds)
        scored = pa.StructArray.from_arrays(
            [lines.parts.strings(), good_probs], ["text", "good"]
        )
        return {"lines": pa.ListArray.from_arrays(lines.bounds, scored)}

    return map_texts(docs, score, "lines ARRAY<STRUCT<text: STRING, good: DOUBLE>>")


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring at least `min_score`, preserving all columns. No shuffle is required."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(_score_texts(model, chunk) for _, chunk in chunks)])
        )

    return docs.filter(score(valid_utf8_text()) >= min_score)


def _score_texts(model: LinearChainCRF, texts: Texts) -> np.ndarray:
    lines, features, lengths = _extract_line_features(texts)
    weighted_sums = segment_sums(
        model.marginals(features, lines.bounds) * lengths, lines.bounds, np.float64
    )
    return np.minimum(
        weighted_sums / np.maximum(segment_sums(lengths, lines.bounds), 1), 1
    )


def _list_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches):
        lines, features, _ = _extract_line_features(texts)
        n_passages = -(-np.diff(lines.bounds) // PASSAGE_LINES)
        doc_indices = offsets_to_segment_ids(sizes_to_offsets(n_passages))
        start_lines = ranges(np.zeros_like(n_passages), n_passages) * PASSAGE_LINES
        offsets = np.append(lines.bounds[doc_indices] + start_lines, len(features))
        packed = Texts(
            features.ravel().view(np.uint8), offsets * _NUM_FEATURES * features.itemsize
        )
        yield record_batch(
            doc_id=rows["doc_id"].take(doc_indices),
            line=start_lines,
            label=rows["label"].take(doc_indices),
            features=packed.binaries(),
        )


def _extract_line_features(texts: Texts) -> tuple[SplitTexts, np.ndarray, np.ndarray]:
    """Return the non-empty lines, their features, and their byte lengths excluding whitespace."""
    split = texts.split(texts.data != ord("\n"))
    lines = split.parts
    words, _, bounds = lines.words()
    n_words = np.diff(bounds)
    lengths = np.diff(words.offsets[bounds])

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        counts = np.diff(np.searchsorted(np.flatnonzero(mask), words.offsets[bounds]))
        return counts / np.maximum(lengths, 1)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, bounds) / np.maximum(n_words, 1)

    is_upper = words.in_range("A", "Z")
    is_digit = words.in_range("0", "9")
    is_letter = is_upper | words.in_range("a", "z") | (words.data >= 0x80)
    is_period_or_comma = (words.data == ord(".")) | (words.data == ord(","))
    word_keys = (offsets_to_segment_ids(bounds) << 32) + words.distinct()[1]
    line_keys = (offsets_to_segment_ids(split.bounds) << 32) + lines.distinct()[1]
    # Features are bounded to [0, 1] so that no line falls far outside the training distribution.
    # Square roots spread out the small fractions that distinguish prose from noise.
    features = [
        np.ones(len(lines)),
        1 / np.sqrt(1 + n_words),
        np.sqrt(n_words / np.maximum(lengths, 1)),
        np.sqrt(byte_fraction(is_upper)),
        np.sqrt(byte_fraction(is_digit)),
        np.sqrt(byte_fraction(is_period_or_comma)),
        np.sqrt(byte_fraction(~(is_letter | is_digit | is_period_or_comma))),
        word_fraction(words.sizes <= 3),
        word_fraction(~(is_letter | is_digit)[words.offsets[:-1]]),
        word_fraction(~is_run_start(word_keys)),
        word_fraction(_is_duplicate(_trigram_hashes(word_keys))),
        np.isin(lines.data[lines.offsets[1:] - 1], list(b".?!")),
        _is_duplicate(line_keys),
        has_equal_neighbour(line_keys),
    ]
    return split, np.column_stack(features).astype(np.float32), lengths


def _trigram_hashes(word_keys: np.ndarray) -> np.ndarray:
    hashes = np.pad(word_keys, (0, 2)).astype(np.uint64) * GOLDEN_RATIO_64
    return window_hashes(hashes ^ (hashes >> 32), 3)


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1
