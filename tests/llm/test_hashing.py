"""Tests for vectorized hashing of byte strings."""

import random

import numpy as np
import pytest
import xxhash

from closebook.llm.hashing import xxh64


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("n_bytes", [0, 3, 8, 70])
def test_xxh64_matches_xxhash_library_for_all_substrings(n_bytes, seed):
    data = random.Random(n_bytes).randbytes(n_bytes)
    starts, stops = np.triu_indices(n_bytes + 1)
    spans = zip(starts, stops, strict=True)
    expected = [xxhash.xxh64_intdigest(data[start:stop], seed) for start, stop in spans]
    assert xxh64(data, starts, stops, seed).tolist() == expected
