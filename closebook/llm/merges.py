"""Vectorized byte-pair encoding (BPE) merges over flat arrays of symbols."""

import heapq

import numpy as np
import pandas as pd

from closebook.llm.arrays import sizes_to_offsets, ranges
from closebook.llm.piece_model import NORMAL, PieceModel

# Each merge takes one round, so the cost is quadratic in word length. Rare words with more symbols
# than this, such as a line of dashes, use a heap-based algorithm that produces the same merges.
LONG_WORD_THRESHOLD = 256
_NO_PIECE = -1


class MergeTable:
    """A lookup from pairs of pieces to their merged piece. Higher-scoring merges apply first."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of(NORMAL)
        merge_rules = [
            (ids[piece[:split]], ids[piece[split:]], merged)
            for piece, merged in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        left, right, merged = np.array(merge_rules, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index((left << 32) | right)
        # Both tables end with a sentinel entry, which a failed lookup (index -1) resolves to.
        self._merged = np.append(merged, _NO_PIECE)
        self._no_rank = len(model.pieces)
        _, ranks = np.unique(-np.array(model.scores), return_inverse=True)
        self._ranks = np.append(ranks, self._no_rank)
        self._is_inert = ~np.isin(np.arange(len(model.pieces)), np.append(left, right))

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to the words delimited by `offsets`; return the pieces and new offsets."""
        # No merge can cross a symbol that is in no pair, so split there. This keeps words short
        # even in scripts without spaces.
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[:-1] = self._is_inert[symbols]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)

        short_word_ids = np.flatnonzero(sizes <= LONG_WORD_THRESHOLD)
        short_word_symbols = symbols[np.repeat(sizes <= LONG_WORD_THRESHOLD, sizes)]
        results = self._merge_in_rounds(
            short_word_ids, sizes[short_word_ids], short_word_symbols
        )
        for word_id in np.flatnonzero(sizes > LONG_WORD_THRESHOLD):
            pieces = self._merge_by_heap(
                symbols[starts[word_id] : starts[word_id] + sizes[word_id]]
            )
            results.append((np.array([word_id]), np.array([len(pieces)]), pieces))

        for word_ids, counts, _ in results:
            sizes[word_ids] = counts
        merged_offsets = sizes_to_offsets(sizes)
        merged = np.empty(merged_offsets[-1], np.int64)
        for word_ids, counts, pieces in results:
            merged[ranges(merged_offsets[word_ids], counts)] = pieces
        return merged, merged_offsets[np.searchsorted(boundaries, offsets)]

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer((left << 32) | right)]

    def _merge_in_rounds(
        self, word_ids: np.ndarray, sizes: np.ndarray, symbols: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge each word's leftmost best-ranked pair per round, until no merges remain.

        Returns (word ids, sizes, pieces) for the words completed in each round.
        """
        results = []
        offsets = sizes_to_offsets(sizes)
        pairs = self._piece_of(symbols, np.roll(symbols, -1))
        while len(word_ids):
            pairs[offsets[1:] - 1] = _NO_PIECE
            rank_keys = (self._ranks[pairs] << 32) | np.arange(len(pairs))
            best_keys = np.minimum.reduceat(rank_keys, offsets[:-1])
            can_merge = (best_keys >> 32) < self._no_rank
            keep_mask = np.repeat(can_merge, sizes)
            results.append(
                (word_ids[~can_merge], sizes[~can_merge], symbols[~keep_mask])
            )

            merge_pos = best_keys[can_merge] & (2**32 - 1)
            symbols[merge_pos], keep_mask[merge_pos + 1] = pairs[merge_pos], False
            merge_pos -= offsets[:-1][can_merge]
            keep_pos = np.flatnonzero(keep_mask)
            word_ids = word_ids[can_merge]
            sizes = sizes[can_merge] - 1
            symbols = symbols[keep_pos]
            pairs = pairs[keep_pos]
            offsets = sizes_to_offsets(sizes)
            merge_pos += offsets[:-1]

            changed_pos = np.concatenate([merge_pos - 1, merge_pos])
            right = symbols.take(changed_pos + 1, mode="clip")
            pairs[changed_pos] = self._piece_of(symbols[changed_pos], right)
        return results

    def _merge_by_heap(self, word: np.ndarray) -> np.ndarray:
        symbols, end = word.tolist(), len(word)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        pairs = [*self._piece_of(word[:-1], word[1:]).tolist(), _NO_PIECE]
        heap = [
            (int(self._ranks[pair]), pos, pair)
            for pos, pair in enumerate(pairs)
            if pair >= 0
        ]
        heapq.heapify(heap)
        while heap:
            _, pos, piece = heapq.heappop(heap)
            if pairs[pos] != piece:
                continue
            right = next_pos[pos]
            symbols[pos], next_pos[pos], prev_pos[next_pos[right]] = (
                piece,
                next_pos[right],
                pos,
            )
            symbols[right] = pairs[right] = pairs[pos] = _NO_PIECE
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    key = symbols[left] << 32 | symbols[next_pos[left]]
                    pairs[left] = _NO_PIECE
                    if key in self._pairs:
                        pairs[left] = int(self._merged[self._pairs.get_loc(key)])
                        heapq.heappush(
                            heap, (int(self._ranks[pairs[left]]), left, pairs[left])
                        )
        return np.array([symbol for symbol in symbols if symbol != _NO_PIECE])
