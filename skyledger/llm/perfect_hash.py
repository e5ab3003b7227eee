"""A minimal perfect hash for a fixed set of byte strings."""

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHashTable:
    """A table of n keys in exactly n slots. Lookups take at most two hashes and one comparison.

    Built with hash and displace (Belazzougui, Botelho and Dietzfelbinger, ESA 2009). The first hash assigns
    keys to buckets. For each bucket, largest first, a seed is found for a second hash that maps its keys to
    free slots. A single-key bucket takes any free slot and stores that slot's bitwise complement as its seed.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        self.size = size = len(entries)
        buckets = [[] for _ in range(size)]
        for key in entries:
            buckets[xxh3_64_intdigest(key) % size].append(key)

        self.seeds = [0] * size
        self.keys = [None] * size
        free_slots = (slot for slot in range(size) if self.keys[slot] is None)
        for bucket_idx, bucket in sorted(
            enumerate(buckets), key=lambda item: -len(item[1])
        ):
            if bucket:
                self.seeds[bucket_idx] = (
                    ~next(free_slots) if len(bucket) == 1 else self._seed_for(bucket)
                )
                for key in bucket:
                    self.keys[self.slot(key)] = key
        self.values = [entries[key] for key in self.keys]

    def _seed_for(self, bucket: list[bytes]) -> int:
        for seed in count(1):
            slots = {xxh3_64_intdigest(key, seed) % self.size for key in bucket}
            if len(slots) == len(bucket) and all(
                self.keys[slot] is None for slot in slots
            ):
                return seed

    def slot(self, key: bytes) -> int:
        """Return the slot that ``key`` hashes to, whether or not it is in the table."""
        seed = self.seeds[xxh3_64_intdigest(key) % self.size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self.size

    def get(self, key: bytes) -> int | None:
        slot = self.slot(key)
        return self.values[slot] if self.keys[slot] == key else None
