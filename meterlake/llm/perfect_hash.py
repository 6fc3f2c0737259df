"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

A key consists of two independent 64-bit hashes, the first of which selects a bucket. The bucket's *pilot* is either
a seed that maps all its keys to free slots or, if negative, the encoded slot of its only key. A slot lookup therefore
takes a single read.
"""

from __future__ import annotations

import numpy as np

from meterlake.llm.arrays import salted_hash

KEYS_PER_BUCKET = 2
MAX_PILOT = 100_000


def bucket_count(key_count: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``key_count`` keys."""
    return key_count // KEYS_PER_BUCKET + 1


def compute_buckets(hashes: np.ndarray, key_count: int) -> np.ndarray:
    """Return the bucket index of each key."""
    return (hashes % bucket_count(key_count)).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, key_count: int
) -> np.ndarray:
    """Return the slot of each key, given its bucket's pilot. An unknown key maps to another key's slot."""
    return np.where(
        pilots < 0,
        ~pilots,
        (salted_hash(fingerprints, pilots) % key_count).astype(np.int64),
    )


def find_pilots(hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Find pilots that map n distinct keys to slots 0 to n - 1, processing the largest buckets first."""
    key_count = len(hashes)
    buckets = compute_buckets(hashes, len(hashes))
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(key_count))
    keys_by_bucket = np.argsort(buckets, kind="stable")
    pilots = np.zeros(len(bucket_sizes), np.int32)
    is_occupied = np.zeros(key_count, bool)
    slot_owners = np.zeros(key_count, np.int64)

    for size in range(bucket_sizes.max(), 1, -1):
        pending_keys = keys_by_bucket[
            bucket_sizes[buckets[keys_by_bucket]] == size
        ].reshape(-1, size)
        pilot = 0
        while len(pending_keys):
            if pilot > MAX_PILOT:
                raise ValueError("the keys are not distinct")
            slots = compute_slots(
                fingerprints[pending_keys], np.array([pilot]), key_count
            )
            slot_owners[slots] = pending_keys
            is_collision_free = (
                (slot_owners[slots] == pending_keys) & ~is_occupied[slots]
            ).all(axis=1)
            is_occupied[slots[is_collision_free]] = True
            pilots[buckets[pending_keys[is_collision_free, 0]]] = pilot
            pending_keys = pending_keys[~is_collision_free]
            pilot = pilot + 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
