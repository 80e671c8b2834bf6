"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word backs off to the mean score of its character n-grams, using the largest n
with a match in any language. Each text is assigned the language with the highest total word score.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, floor, log2, octet_length

from closebook.llm.arrays import (
    interval_mask,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
)
from closebook.llm.corpus import store, valid_utf8_text
from closebook.llm.texts import Texts, iter_text_chunks, map_texts, record_batch

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Longer words are counted but always scored by their n-grams, which bounds the model size in bytes.
MAX_KNOWN_WORD_BYTES = 64
# A feature unseen in a language is treated as this many times rarer than the rarest of its level.
UNSEEN_FACTOR = 10

# A feature's `level` is its n-gram length, or this value for a whole word.
_WORD_LEVEL = 0
_COUNTS_SCHEMA = "language LONG, level LONG, text STRING, count LONG"
_BANDS_PER_DOUBLING = 8


class LanguageModel:
    """Word and n-gram log frequencies per language, relative to the floor for unseen features."""

    def __init__(self, languages: list[str], entries: pa.Table):
        self.languages = languages
        self._features: dict[int, tuple[pa.Array, int]] = {}
        levels = entries["level"].to_numpy()
        log_freqs = np.log(entries["share"].to_numpy())
        feature_ids = np.zeros(len(entries), np.int32)
        scores = np.zeros(len(entries), np.float32)
        self._size = 0
        for level in sorted(
            set(levels.tolist()), key=lambda level: (level != _WORD_LEVEL, -level)
        ):
            indices = np.flatnonzero(levels == level)
            texts, text_ids = Texts.of(entries["text"].take(indices)).distinct()
            feature_ids[indices] = self._size + text_ids
            scores[indices] = (
                log_freqs[indices] - log_freqs[indices].min() + np.log(UNSEEN_FACTOR)
            )
            self._features[level] = texts.binaries(), self._size
            self._size += len(texts)
        lang_ids = entries["language"].to_numpy()
        self._gains = [
            (feature_ids[lang_ids == lang_id], scores[lang_ids == lang_id])
            for lang_id in range(len(languages))
        ]

    def predict(self, texts: Texts) -> Mapping[str, np.ndarray]:
        """Return each text's predicted language (`lang_pred`) and posterior probability (`score`)."""
        vocabulary, token_ids, offsets = _words(texts)
        word_ids, feature_ids, weights = self._evidence(vocabulary)
        # The last column is for texts whose language is undetermined.
        totals = np.full((len(texts), len(self.languages) + 1), -1.0)
        for lang_id, (known_ids, scores) in enumerate(self._gains):
            feature_scores = np.zeros(self._size, np.float32)
            feature_scores[known_ids] = scores
            word_scores = np.bincount(
                word_ids, feature_scores[feature_ids] * weights, len(vocabulary)
            )
            totals[:, lang_id] = segment_sums(
                word_scores[token_ids], offsets, np.float64
            )

        has_letter = _matches_regex(vocabulary, r"\p{L}")
        is_determined = (segment_sums(has_letter[token_ids], offsets) > 0) & bool(
            self.languages
        )
        sum_exp = np.exp(totals[:, :-1] - totals.max(axis=1, keepdims=True)).sum(axis=1)
        predicted_ids = np.where(
            is_determined, totals.argmax(axis=1), len(self.languages)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(predicted_ids),
            "score": is_determined / np.maximum(sum_exp, 1),
        }

    def _evidence(self, vocabulary: Texts) -> tuple[np.ndarray, ...]:
        """Return the features that score each word, as (word ids, feature ids, weights) arrays."""
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        unmatched = np.arange(len(vocabulary))
        for level, (known_features, level_offset) in self._features.items():
            ngrams, word_indices = _extract_features(
                Texts.of(vocabulary.binaries().take(unmatched)), level
            )
            indices = (
                pc.index_in(ngrams.binaries(), value_set=known_features)
                .fill_null(-1)
                .to_numpy()
            )
            word_indices = word_indices[indices >= 0]
            indices = indices[indices >= 0]
            hits = np.bincount(word_indices, minlength=len(unmatched))
            matches.append(
                (
                    unmatched[word_indices],
                    level_offset + indices,
                    1 / hits[word_indices],
                )
            )
            unmatched = unmatched[hits == 0]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


def train_language_model(
    docs: DataFrame, max_ngram_length: int = 5, max_entries: int = 1_000_000
) -> LanguageModel:
    """Train a model from the word and n-gram counts of all rows with a non-null `lang`.

    The model keeps at most `max_entries` of the most frequent features, with an equal quota per
    language and level. This bounds the data sent to each task; rarer words are scored by backoff.
    """
    labelled_df = docs.select(
        col("lang").cast("string").alias("lang"), valid_utf8_text().alias("text")
    )
    labelled_df = labelled_df.filter("lang IS NOT NULL")
    lang_counts_df = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in lang_counts_df.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    words_df = _sum_counts(
        labelled_df.mapInArrow(partial(_count_words, languages), _COUNTS_SCHEMA)
    )
    ngrams_df = _sum_counts(
        words_df.mapInArrow(partial(_count_ngrams, max_ngram_length), _COUNTS_SCHEMA)
    )
    quota = max_entries // (max(len(languages), 1) * (max_ngram_length + 1))
    return LanguageModel(
        languages, _select_top_features(words_df.union(ngrams_df), quota).toArrow()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred` and `score` (0 to 1), based only on its full text.

    Texts with no letters are labelled "und" with score 0, as are all texts if the model has no
    languages. Ties, such as for an unknown script, go to the language with the most training rows.
    """
    return map_texts(docs, model.predict, "lang_pred STRING, score DOUBLE")


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return store(
        counts_df.groupBy("language", "level", "text").agg(
            F.sum("count").alias("count")
        )
    )


def _select_top_features(counts_df: DataFrame, quota: int) -> DataFrame:
    """Select the features of the top frequency bands that fit in `quota`, per language and level.

    Only the band histogram is ranked, and it has just a few hundred rows per language and level.
    """
    group_cols = ["language", "level"]
    banded_df = counts_df.withColumn("band", floor(log2("count") * _BANDS_PER_DOUBLING))
    histogram_df = banded_df.groupBy(*group_cols, "band").agg(
        F.count("*").alias("features"), F.sum("count").alias("occurrences")
    )
    group_window = Window.partitionBy(*group_cols)
    top_bands_df = histogram_df.select(
        *group_cols,
        "band",
        F.sum("features").over(group_window.orderBy(desc("band"))).alias("rank"),
        F.sum("occurrences").over(group_window).alias("total"),
    ).filter(col("rank") <= quota)
    return (
        banded_df.filter(octet_length("text") <= MAX_KNOWN_WORD_BYTES)
        .join(broadcast(top_bands_df), [*group_cols, "band"])
        .selectExpr(*group_cols, "text", "count / total AS share")
    )


def _count_words(
    languages: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_chunks(batches):
        vocabulary, token_ids, offsets = _words(texts)
        lang_ids = pc.index_in(batch["lang"], value_set=pa.array(languages)).to_numpy()
        yield _count_features(
            _WORD_LEVEL, vocabulary, token_ids, np.repeat(lang_ids, np.diff(offsets))
        )


def _count_ngrams(
    longest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words in iter_text_chunks(batches):
        lang_ids = batch["language"].to_numpy()
        counts = batch["count"].to_numpy()
        for level in range(1, longest + 1):
            ngrams, word_indices = _extract_features(words, level)
            yield _count_features(
                level, *ngrams.distinct(), lang_ids[word_indices], counts[word_indices]
            )


def _count_features(
    level: int,
    features: Texts,
    feature_ids: np.ndarray,
    languages: np.ndarray,
    weights: np.ndarray | None = None,
) -> pa.RecordBatch:
    keys = pa.array(feature_ids * MAX_LANGUAGES + languages).dictionary_encode()
    feature, language = np.divmod(keys.dictionary.to_numpy(), MAX_LANGUAGES)
    count = np.bincount(keys.indices.to_numpy(), weights).astype(np.int64)
    text = features.strings().take(feature)
    return record_batch(language=language, level=level, text=text, count=count)


def _words(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Tokenize texts into runs of Unicode letters and marks.

    Returns the lowercased vocabulary, each token's vocabulary id and each text's token offsets.
    """
    texts = texts.case_folded()
    starts = np.flatnonzero(texts.data >= 0xC0)
    stops = starts + 2 + (texts.data[starts] >= 0xE0) + (texts.data[starts] >= 0xF0)
    non_ascii_chars, char_ids = texts.slices(starts, stops).distinct()
    is_separator = ~_matches_regex(non_ascii_chars, r"[\p{L}\p{M}]")[char_ids]
    in_word = texts.in_range("a", "z") | (texts.data >= 0x80)
    words = texts.split(
        in_word
        & ~interval_mask(starts[is_separator], stops[is_separator], len(in_word))
    )
    vocabulary, token_ids = words.parts.distinct()
    return Texts.of(pc.utf8_lower(vocabulary.strings())), token_ids, words.bounds


def _extract_features(words: Texts, level: int) -> tuple[Texts, np.ndarray]:
    """Return the features at `level` and the index of the word each came from.

    Features are whole words, or character n-grams of words padded with a space at each end.
    """
    if level == _WORD_LEVEL:
        return words, np.arange(len(words))
    padded = words.wrapped(b" ", b" ")
    char_starts = padded.character_starts()
    word_offsets = np.searchsorted(char_starts, padded.offsets)
    counts = np.maximum(np.diff(word_offsets) - level + 1, 0)
    starts = ranges(word_offsets[:-1], counts)
    return padded.slices(
        char_starts[starts], char_starts[starts + level]
    ), offsets_to_segment_ids(sizes_to_offsets(counts))


def _matches_regex(texts: Texts, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts.strings(), pattern).to_numpy(
        zero_copy_only=False
    )
