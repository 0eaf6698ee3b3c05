"""A compact hash table mapping 64-bit hashes to integers, with vectorized lookups."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MISSING = -1


class HashTable(NamedTuple):
    """An open-addressing table with linear probing, backed by two flat arrays, with a load factor of at most 0.5."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def with_room(cls, capacity: int, value_type: type = np.int32) -> HashTable:
        num_slots = 1 << max(2 * capacity - 1, 1).bit_length()
        return cls(
            np.zeros(num_slots, np.uint64), np.full(num_slots, MISSING, value_type)
        )

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashTable:
        table = cls.with_room(len(keys))
        table.add(keys, values)
        return table

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct new keys with non-negative values. The caller must not exceed the requested capacity."""
        slots = self._home(keys)
        while len(keys):
            is_free = self.values[slots] == MISSING
            self.keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self.keys[slots] == keys)
            self.values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._after(slots[~inserted])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or :data:`MISSING` if the key is absent."""
        slots = self._home(keys)
        results = self.values[slots]
        pending = np.flatnonzero((self.keys[slots] != keys) & (results != MISSING))
        slots = slots[pending]
        while len(pending):
            slots = self._after(slots)
            results[pending] = values = self.values[slots]
            is_collision = (self.keys[slots] != keys[pending]) & (values != MISSING)
            pending = pending[is_collision]
            slots = slots[is_collision]
        return results

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self.keys) - 1)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self.keys) - 1)
