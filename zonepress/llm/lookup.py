"""Compact hash tables for short byte strings, with vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from zonepress.llm.arrays import from_byte_buffer, mix, to_byte_buffer

# A key holds the string's bytes and length, so there are no false positives. Strings that do not fit are never stored.
KEY_BYTES = 24
MISSING_ID = 0


class KeyIndex:
    """An open-addressing hash index that assigns 1-based ids to up to ``capacity`` strings, at 32 bytes per entry."""

    def __init__(self, capacity: int):
        self.size = 0
        self._slots = np.zeros(2 * capacity + 1, np.int32)
        self._keys = np.zeros((capacity + 1, KEY_BYTES // 8), np.uint64)

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the id of each string, or ``MISSING_ID`` if it is not in the index."""
        ids = np.full(len(strings), MISSING_ID)
        keys, slots, pending = self._address(strings)
        while len(pending):
            probed_ids = self._slots[slots[pending]]
            is_hit = (
                self._keys.take(probed_ids, axis=0) == keys.take(pending, axis=0)
            ).all(axis=1)
            ids[pending[is_hit]] = probed_ids[is_hit]
            pending = pending[~is_hit & (probed_ids != MISSING_ID)]
            slots[pending] = (slots[pending] + 1) % len(self._slots)
        return ids

    def add(self, strings: pa.Array) -> np.ndarray:
        """Assign sequential ids to new, distinct strings and return the input positions of those inserted.

        Strings that are too long or exceed the remaining capacity are skipped.
        """
        keys, slots, inserted = self._address(strings)
        inserted = inserted[: len(self._keys) - 1 - self.size]
        ids = self.size + 1 + np.arange(len(inserted))
        slots = slots[inserted]
        self._keys[ids] = keys[inserted]
        self.size += len(inserted)
        while len(ids):
            is_free = self._slots[slots] == MISSING_ID
            self._slots[slots[is_free]] = ids[is_free]
            collided = self._slots[slots] != ids
            ids = ids[collided]
            slots = (slots[collided] + 1) % len(self._slots)
        return inserted

    def _address(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the keys, their initial probe slots, and the positions of the strings that fit in a key."""
        data, offsets = to_byte_buffer(strings)
        lengths = np.diff(offsets).clip(max=KEY_BYTES).astype(np.uint8)
        keys = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, KEY_BYTES)), KEY_BYTES
        )[offsets[:-1]]
        keys *= np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8).take(lengths, axis=0)
        keys[:, -1] = lengths
        keys = keys.view(np.uint64)
        hashes = np.zeros(len(lengths), np.uint64)
        for key_part in keys.T:
            hashes = mix(hashes ^ key_part)
        return (
            keys,
            (hashes % np.uint64(len(self._slots))).astype(np.int64),
            np.flatnonzero(lengths < KEY_BYTES),
        )


class WorkerCache:
    """A cache of computed values for up to ``capacity`` short strings. All entries are evicted when it is full."""

    def __init__(self, capacity: int = 1_500_000):
        self._capacity, self._index = capacity, None

    def get(
        self, strings: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return a binary value for each string, computing all cache misses in one call. Strings must be distinct."""
        if self._index is None or self._index.size == self._capacity:
            self._index = KeyIndex(self._capacity)
            self._values, self._bounds = bytearray(), np.zeros(
                self._capacity + 2, np.int64
            )
        ids = self._index.find(strings)
        hits = np.flatnonzero(ids != MISSING_ID)
        misses = np.flatnonzero(ids == MISSING_ID)
        cached = from_byte_buffer(
            self._values, self._bounds[: self._index.size + 2]
        ).take(ids[hits])
        computed = compute(strings.take(misses))

        first_new_id = self._index.size + 1
        data, offsets = to_byte_buffer(
            computed.take(self._index.add(strings.take(misses)))
        )
        self._bounds[first_new_id : first_new_id + len(offsets)] = (
            len(self._values) + offsets
        )
        self._values.extend(data)
        order = np.empty(len(strings), np.int64)
        order[np.append(hits, misses)] = np.arange(len(strings))
        return pa.concat_arrays([cached, computed]).take(order)

    def get_numbers(
        self, strings: pa.Array, compute: Callable[[pa.Array], np.ndarray], dtype: type
    ) -> np.ndarray:
        """Like :meth:`get`, but return one numeric value per string."""

        def compute_as_bytes(misses: pa.Array) -> pa.Array:
            values = compute(misses).astype(dtype)
            return from_byte_buffer(
                values.view(np.uint8), np.arange(len(misses) + 1) * values.itemsize
            )

        return to_byte_buffer(self.get(strings, compute_as_bytes))[0].view(dtype)
