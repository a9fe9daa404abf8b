"""Cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014): a compact set with deletion.

Each key is stored as a 16-bit fingerprint in one of two four-slot buckets. There are no false
negatives, and the false positive rate is about 1 in 10,000.
"""

from random import Random

import numpy as np

_BUCKET_SLOTS = 4
_MAX_KICKS = 500
_EMPTY = 0


class CuckooFilter:
    """An approximate set of uniformly distributed 64-bit keys. Only inserted keys may be deleted."""

    def __init__(self, stored: bytes):
        self._slots = np.frombuffer(stored, "<u2").reshape(-1, _BUCKET_SLOTS).copy()
        self._mask = len(self._slots) - 1

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from the keys, with spare capacity for at least a third more."""
        num_buckets = 1 << (len(keys) // 3).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * _BUCKET_SLOTS * num_buckets))
            if all(map(cuckoo_filter.insert, keys.tolist())):
                return cuckoo_filter
            num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets, alt_buckets = self._places(keys)
        fingerprints = fingerprints[:, None]
        return (
            (self._slots[buckets] == fingerprints)
            | (self._slots[alt_buckets] == fingerprints)
        ).any(axis=1)

    def insert(self, key: int) -> bool:
        """Insert a key, returning False if the filter is full.

        A failed insert drops a key, so the filter must then be rebuilt.
        """
        fingerprint, bucket, alt_bucket = self._places(key)
        if self._swap(bucket, _EMPTY, fingerprint) or self._swap(
            alt_bucket, _EMPTY, fingerprint
        ):
            return True
        rng = Random(key)
        for _ in range(_MAX_KICKS):
            slot = rng.randrange(_BUCKET_SLOTS)
            fingerprint, self._slots[bucket, slot] = (
                int(self._slots[bucket, slot]),
                fingerprint,
            )
            bucket = self._other_bucket(bucket, fingerprint)
            if self._swap(bucket, _EMPTY, fingerprint):
                return True
        return False

    def delete(self, key: int) -> None:
        fingerprint, bucket, alt_bucket = self._places(key)
        if not (
            self._swap(bucket, fingerprint, _EMPTY)
            or self._swap(alt_bucket, fingerprint, _EMPTY)
        ):
            raise KeyError(key)

    def _places(self, key):
        """Return the fingerprint and both candidate buckets for a key or an array of keys."""
        fingerprint = (key >> 32) % 0xFFFF + 1
        bucket = key & self._mask
        return fingerprint, bucket, self._other_bucket(bucket, fingerprint)

    def _other_bucket(self, bucket, fingerprint):
        return (bucket ^ fingerprint * 0x5BD1E995) & self._mask

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._slots[bucket].tolist()
        if old in fingerprints:
            self._slots[bucket, fingerprints.index(old)] = new
        return old in fingerprints
