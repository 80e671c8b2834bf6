"""Batch phrase search over the posting lists of one index segment, matching rarest terms first."""

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import (
    bounded_slices,
    merge_intervals,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from closebook.llm.texts import SplitTexts, Texts

_PHRASE_BATCH_SIZE = 2**16
_CANDIDATE_BATCH_SIZE = 2**20
_POSITION_MASK = 2**32 - 1


def extract_terms(texts: Texts) -> SplitTexts:
    """Tokenize texts into runs of digits, letters and non-ASCII bytes, lowercasing A-Z."""
    lowercased = texts.case_folded()
    is_alphanumeric = lowercased.in_range("a", "z") | lowercased.in_range("0", "9")
    return lowercased.split(is_alphanumeric | (lowercased.data >= 0x80))


class _Postings:
    """A segment's posting lists (`number`, `positions`), flattened into one sorted array."""

    def __init__(self, rows: pa.Table, n_terms: int):
        rows = rows.sort_by("number")
        posting_lists = rows["positions"].combine_chunks()
        self.counts = np.zeros(n_terms, np.int64)
        self.counts[rows["number"].to_numpy()] = (
            posting_lists.value_lengths().to_numpy()
        )
        self._offsets = sizes_to_offsets(self.counts)
        keys = (
            offsets_to_segment_ids(self._offsets) << 32
        ) + posting_lists.flatten().to_numpy()
        self._keys = np.append(keys, n_terms << 32)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self._keys[ranges(self._offsets[term_ids], self.counts[term_ids])]
            & _POSITION_MASK
        )

    def distance(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's first occurrence at or after the given position.

        The distance is very large if there is no such occurrence.
        """
        search_keys = (term_ids << 32) + positions
        return self._keys[np.searchsorted(self._keys, search_keys)] - search_keys


class Phrases:
    """Phrase queries for each item's n-grams of `window` words. A shorter item is one phrase."""

    def __init__(self, items: Texts, window: int, slop: int):
        if window < 1 or slop < 0:
            raise ValueError("window must be positive, and slop not negative")
        self._window, self._slop = window, slop
        words, _, bounds = extract_terms(items)
        terms, self._words = words.distinct()
        self.terms = terms.strings()
        n_words = np.diff(bounds)
        n_phrases = np.maximum(n_words - window + 1, np.minimum(n_words, 1))
        self._item = offsets_to_segment_ids(sizes_to_offsets(n_phrases))
        self._first = ranges(bounds[:-1], n_phrases)
        self._length = np.minimum(n_words, window)[self._item]

    def find(self, rows: pa.Table, doc_bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (item, document, start, stop) for each merged span of an item's matches."""
        postings = _Postings(rows, len(self.terms))
        cum_missing = sizes_to_offsets(postings.counts[self._words] == 0)
        eligible = np.flatnonzero(
            cum_missing[self._first + self._length] == cum_missing[self._first]
        )

        def get_doc_index(positions: np.ndarray) -> np.ndarray:
            return np.searchsorted(doc_bounds, positions, "right") - 1

        starts = stops = np.empty(0, np.int64)
        for batch in np.array_split(eligible, len(eligible) // _PHRASE_BATCH_SIZE + 1):
            offsets = np.minimum(np.arange(self._window), self._length[batch, None] - 1)
            frequencies = postings.counts[
                self._words[self._first[batch, None] + offsets]
            ]
            rarest_first = np.take_along_axis(
                offsets, np.argsort(frequencies, axis=1), axis=1
            )
            n_candidates = frequencies.min(axis=1) * (self._slop + 1)
            for chunk in bounded_slices(n_candidates, _CANDIDATE_BATCH_SIZE):
                phrase_ids, start = self._intersect(
                    postings, batch[chunk], rarest_first[chunk]
                )
                phrase_ids, start, stop = self._in_order(postings, phrase_ids, start)
                same_doc = get_doc_index(start) == get_doc_index(stop - 1)
                item_prefix = self._item[phrase_ids[same_doc]] << 32
                starts, stops = merge_intervals(
                    np.append(starts, item_prefix + start[same_doc]),
                    np.append(stops, item_prefix + stop[same_doc]),
                )
        return (
            starts >> 32,
            get_doc_index(starts & _POSITION_MASK),
            starts & _POSITION_MASK,
            stops & _POSITION_MASK,
        )

    def _intersect(
        self, postings: _Postings, phrase_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (phrase, start) candidates by intersecting offset-aligned posting lists."""
        term_ids = self._words[self._first[phrase_ids, None] + offsets]
        row = offsets_to_segment_ids(sizes_to_offsets(postings.counts[term_ids[:, 0]]))
        start = postings.positions(term_ids[:, 0]) - offsets[row, 0]
        row = np.repeat(row, self._slop + 1)
        start = (start[:, None] - np.arange(self._slop + 1)).ravel()
        row, start = row[start >= 0], start[start >= 0]
        for rank in range(1, self._window):
            within_slop = (
                postings.distance(term_ids[row, rank], start + offsets[row, rank])
                <= self._slop
            )
            row, start = row[within_slop], start[within_slop]
        return phrase_ids[row], start

    def _in_order(
        self, postings: _Postings, phrase_ids: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (phrase, start, stop) for candidates whose words are in order within the slop."""
        if not self._slop:
            return phrase_ids, start, start + self._length[phrase_ids]
        skipped = np.zeros_like(start)
        for offset in range(self._window):
            offsets = np.minimum(offset, self._length[phrase_ids] - 1)
            term_ids = self._words[self._first[phrase_ids] + offsets]
            skipped += postings.distance(term_ids, start + offsets + skipped)
            within_slop = skipped <= (self._slop if offset else 0)
            phrase_ids = phrase_ids[within_slop]
            start = start[within_slop]
            skipped = skipped[within_slop]
        return phrase_ids, start, start + self._length[phrase_ids] + skipped
