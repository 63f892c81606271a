"""A minimal perfect hash of integer keys, built by hashing and displacing.

Keys fall into small buckets. For each bucket, largest first, a seed is sought
that sends all its keys to free slots; a bucket of one key just names its slot.
Every slot keeps a fingerprint, so keys that were never stored are recognised
(but for one in 2^32).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from logscope.llm.text import mix

KEYS_PER_BUCKET = 4
SEEDS_AT_ONCE = 128


def _slots(keys: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (mix(keys + mix(np.asarray(seeds, np.uint64) + np.uint64(1))) % np.uint64(size)).astype(np.int64)


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    """``seeds`` by bucket (negative: minus one minus the slot), ``prints`` and ``places`` by slot."""

    seeds: np.ndarray
    prints: np.ndarray
    places: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, places: np.ndarray) -> PerfectHash:
        """Index distinct 64-bit keys; each leads to the place at the same position."""
        keys, size = keys.astype(np.int64).view(np.uint64), len(keys)
        seeds = np.zeros(max(1, size // KEYS_PER_BUCKET), np.int32)
        owner = np.full(size, -1, np.int64)
        bucket = (mix(keys) % np.uint64(len(seeds))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.cumsum(np.bincount(bucket, minlength=len(seeds)))[:-1])
        single = []
        for group in sorted(groups, key=len, reverse=True):
            if len(group) < 2:
                single += [int(i) for i in group]
                continue
            seed, fits = 0, np.zeros(0, bool)
            while not fits.any():
                tried = np.arange(seed, seed + SEEDS_AT_ONCE)
                slots = _slots(keys[group], tried[:, None], size)
                fits = (owner[slots] < 0).all(axis=1) & (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
                seed += SEEDS_AT_ONCE
            first = int(fits.argmax())
            owner[slots[first]] = group
            seeds[bucket[group[0]]] = tried[first]
        for i, slot in zip(single, np.flatnonzero(owner < 0)):
            owner[slot] = i
            seeds[bucket[i]] = -1 - slot
        return cls(seeds, _prints(keys[owner]), places[owner].astype(np.int32))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in constant time; -1 for keys that aren't stored."""
        keys = keys.astype(np.int64).view(np.uint64)
        if not len(self.places):
            return np.full(len(keys), -1, np.int64)
        seeds = self.seeds[(mix(keys) % np.uint64(len(self.seeds))).astype(np.int64)].astype(np.int64)
        slots = np.where(seeds < 0, -1 - seeds, _slots(keys, np.maximum(seeds, 0), len(self.places)))
        return np.where(self.prints[slots] == _prints(keys), self.places[slots], -1).astype(np.int64)
