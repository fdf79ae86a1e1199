"""Memoization helpers for per-word computations, since most words in a corpus occur many times."""

import gc
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Helper = TypeVar("Helper")

_INITIAL_SLOTS = 1 << 12


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise stay at peak memory usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Helper]
) -> Callable[[], Helper]:
    """Return a getter for tasks that calls ``factory`` once per Python worker and caches the result for the stage."""
    # A worker retains its copy of a broadcast value for as long as its tasks use it.
    worker_cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Helper:
        if not worker_cache.value:
            release_memory()
            worker_cache.value.append(factory())
        return worker_cache.value[0]

    return get_or_create


class HashCache:
    """A hash table from 64-bit hashes to numbers that uses vectorized linear probing and grows up to ``max_slots``."""

    def __init__(self, dtype: type, max_slots: int = 1 << 22) -> None:
        self.slots = np.zeros(
            min(max_slots, _INITIAL_SLOTS), [("key", np.uint64), ("value", dtype)]
        )
        self.most_slots = max_slots
        self.room = max_slots // 2

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and entry of each key's slot, or of the first empty slot probed if the key is absent."""
        mask = len(self.slots) - 1
        indices = (keys & np.uint64(mask)).view(np.int64)
        entries = self.slots.take(indices)
        pending = np.flatnonzero(entries["key"] != keys)
        while len(pending := pending[entries["key"][pending] != 0]):
            indices[pending] = (indices[pending] + 1) & mask
            entries.put(pending, self.slots.take(indices[pending]))
            pending = pending[entries["key"][pending] != keys[pending]]
        return indices, entries

    def _store(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.room -= len(keys)
        n_keys = self.most_slots // 2 - self.room
        if (n_slots := min(1 << (3 * n_keys).bit_length(), self.most_slots)) > len(
            self.slots
        ):
            old_entries = self.slots[self.slots["key"] != 0]
            self.slots = np.zeros(n_slots, old_entries.dtype)
            self._insert(old_entries["key"], old_entries["value"])
        self._insert(keys, values)

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        while len(keys):
            indices = self._probe(keys)[0]
            self.slots["key"][indices] = keys
            inserted = self.slots["key"][indices] == keys
            self.slots["value"][indices[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def recall(
        self, hashes: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the value for each hash. ``compute`` receives one index into ``hashes`` per distinct cache miss."""
        keys = np.maximum(hashes, 1)
        entries = self._probe(keys)[1]
        values = entries["value"].copy()
        misses = np.flatnonzero(entries["key"] == 0)
        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        computed = compute(misses[first_indices])
        values[misses] = computed[inverse]
        self._store(new_keys[: self.room], computed[: self.room])
        return values
