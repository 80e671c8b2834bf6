"""Brute-force reference implementations of the corpus operators over (doc_id, text) rows."""

import hashlib
import re
from collections import Counter, defaultdict

import xxhash


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def sliding_windows(sequence, window_size: int) -> list:
    return [
        sequence[start : start + window_size]
        for start in range(len(sequence) - window_size + 1)
    ]


def without_repeated_bytes(rows, window_size: int) -> list[tuple]:
    """Remove all occurrences of repeated byte windows; return (doc_id, n_bytes, spans, kept)."""
    counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows(utf8(text), window_size)
    )
    result = []
    for doc_id, text in rows:
        data = utf8(text)
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, window_size)):
            if counts[window] > 1:
                removal_mask[start : start + window_size] = b"x" * window_size
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        result.append((doc_id, len(data), spans, kept_bytes))
    return result


def without_repeated_passages(rows, window_size: int) -> list[tuple]:
    """Remove passages seen in a lower-ID doc; return (doc_id, n_words, n_removed, kept_text)."""
    tokenized_docs = [(doc_id, tuple(utf8(text).split())) for doc_id, text in rows]
    doc_ids_by_window = defaultdict(set)
    for doc_id, words in tokenized_docs:
        for window in sliding_windows(words, window_size):
            doc_ids_by_window[window] |= {doc_id} - {None}
    result = []
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start, window in enumerate(sliding_windows(words, window_size)):
            if doc_id is not None and min(doc_ids_by_window[window]) < doc_id:
                removed_positions.update(range(start, start + window_size))
        kept_bytes = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), kept_bytes.decode()))
    return result


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = utf8(text).lower().split()
    shingles = sliding_windows(words, min(shingle_words, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = (
        bits.count("1") * 2 > len(hashes) for bits in zip(*hashes, strict=True)
    )
    return int("0" + "".join("01"[bit] for bit in majority_bits), 2)


def connected_components(nodes, has_edge) -> list[set]:
    """Return the connected components of the graph defined by `has_edge`."""
    components = []
    for node in set(nodes):
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components


def find_near_duplicates(
    rows, shingle_words: int = 3, max_distance: int = 3
) -> list[tuple]:
    """Cluster by SimHash Hamming distance; return (doc_id, unsigned fingerprint, component_id)."""
    hashed_docs = [(doc_id, simhash(text, shingle_words)) for doc_id, text in rows]
    component_ids, fingerprints = {}, {fingerprint for _, fingerprint in hashed_docs}
    for component in connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    ):
        ids = [
            doc_id
            for doc_id, fingerprint in hashed_docs
            if fingerprint in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(ids, default=None))
    return [
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in hashed_docs
    ]


def find_contamination(
    rows, items, window_size: int = 13, slop: int = 0
) -> list[tuple]:
    """Measure benchmark overlap; return (doc_id, n_words, n_hit, item_ids, contaminated)."""

    def tokenize(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())

    def find_match_end(phrase, words, start):
        n_matched = 0
        for position in range(start, min(len(words), start + len(phrase) + slop)):
            n_matched += words[position] == phrase[n_matched]
            if n_matched == len(phrase):
                return position + 1
            if position + 1 - start - n_matched > slop:
                break
        return None

    phrases_by_first_word = defaultdict(list)
    for item_id, text in items:
        words = tokenize(text)
        for phrase in (
            sliding_windows(words, min(window_size, len(words))) if words else []
        ):
            phrases_by_first_word[phrase[0]].append((item_id, phrase))
    result = []
    for doc_id, text in rows:
        words, hit_positions, matched_item_ids = tokenize(text), set(), set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(word, ()):
                if stop := find_match_end(phrase, words, start):
                    hit_positions.update(range(start, stop))
                    matched_item_ids.add(item_id)
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_item_ids - {None}),
                is_contaminated,
            )
        )
    return result
