"""Vectorized XXH64 for short byte strings, where per-string library call overhead dominates."""

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
# XXH64 processes inputs of at least this length in stripes; those are delegated to `xxhash`.
_STRIPE_BYTES = 32


def xxh64(data: bytes, starts: np.ndarray, stops: np.ndarray, seed: int) -> np.ndarray:
    """Return the unsigned hash of each `data[start:stop]`, batching strings of the same length."""
    hashes = np.empty(len(starts), np.uint64)
    sizes = np.minimum(stops - starts, _STRIPE_BYTES).astype(np.uint8)
    for size in range(_STRIPE_BYTES):
        if len(indices := np.flatnonzero(sizes == size)):
            hashes[indices] = _hash_fixed_length(data, starts[indices], size, seed)
    long_indices = np.flatnonzero(sizes == _STRIPE_BYTES)
    spans = zip(
        memoryview(starts[long_indices]), memoryview(stops[long_indices]), strict=True
    )
    digests = (xxhash.xxh64_intdigest(data[start:stop], seed) for start, stop in spans)
    hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
    return hashes


def _hash_fixed_length(
    data: bytes, starts: np.ndarray, size: int, seed: int
) -> np.ndarray:
    def read_lane(offset: int, width: int) -> np.ndarray:
        unaligned_view = np.ndarray(
            len(data) - width + 1, f"<u{width}", data, strides=(1,)
        )
        return unaligned_view[starts + offset].astype(np.uint64, copy=False)

    acc = np.full(len(starts), (seed + _PRIME_5 + size) % 2**64, np.uint64)
    for offset in range(0, size - 7, 8):
        acc ^= _rotate_left(read_lane(offset, 8) * _PRIME_2, 31) * _PRIME_1
        acc = _rotate_left(acc, 27) * _PRIME_1 + _PRIME_4
    if size % 8 >= 4:
        acc = (
            _rotate_left(acc ^ read_lane(size - size % 8, 4) * _PRIME_1, 23) * _PRIME_2
            + _PRIME_3
        )
    for offset in range(size - size % 4, size):
        acc = _rotate_left(acc ^ read_lane(offset, 1) * _PRIME_5, 11) * _PRIME_1
    acc = (acc ^ (acc >> 33)) * _PRIME_2
    acc = (acc ^ (acc >> 29)) * _PRIME_3
    return acc ^ (acc >> 32)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
