"""A cuckoo filter over 128-bit digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from collections.abc import Iterable

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 200
_INITIAL_BUCKETS = 16


def _fingerprints_and_buckets(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Derive a fingerprint and a bucket hash from the last 64 bits of each key.

    Fingerprints are never 0, which marks an empty slot.
    """
    key_parts = np.frombuffer(b"".join(keys), "<u4").reshape(-1, 4).astype(np.int64)
    return key_parts[:, 2] % 0xFFFF + 1, key_parts[:, 3]


def _candidate_buckets(table: np.ndarray, fingerprint, bucket) -> tuple:
    """Return a fingerprint's two candidate buckets. Each can be derived from the other."""
    mask = len(table) - 1
    return bucket & mask, (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) & mask


def _replace_fingerprint(table: np.ndarray, buckets: tuple, old: int, new: int) -> bool:
    for bucket in buckets:
        slots = table[bucket].tolist()
        if old in slots:
            table[bucket, slots.index(old)] = new
            return True
    return False


def _insert_with_eviction(table: np.ndarray, fingerprint: int, bucket: int) -> bool:
    """Insert a fingerprint, evicting others to their alternate buckets. Roll back on failure."""
    undo_log = []
    for kick in range(_MAX_KICKS):
        candidates = _candidate_buckets(table, fingerprint, bucket)
        if _replace_fingerprint(table, candidates, 0, fingerprint):
            return True
        bucket = candidates[1]
        slot = (fingerprint + kick) % _SLOTS_PER_BUCKET
        evicted = int(table[bucket, slot])
        undo_log.append((bucket, slot, evicted))
        table[bucket, slot], fingerprint = fingerprint, evicted
    for bucket, slot, evicted in reversed(undo_log):
        table[bucket, slot] = evicted
    return False


class CuckooFilter:
    """An approximate set with a false positive rate of about 1 in 8,000 and no false negatives.

    When full, the filter grows by adding a table at least twice as large as the previous one.
    """

    def __init__(self, tables: Iterable[bytes] = (), writable: bool = True):
        buffers = map(bytearray, tables) if writable else tables
        self._tables = [
            np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_BUCKET)
            for data in buffers
        ]

    def tables(self) -> list[bytes]:
        """Serialize the non-empty tables. Pass them to the constructor to restore the filter."""
        return [table.tobytes() for table in self._tables if table.any()]

    def contains(self, keys: list[bytes]) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        fingerprints, buckets = _fingerprints_and_buckets(keys)
        found = np.zeros(len(keys), bool)
        for table in self._tables:
            for candidate in _candidate_buckets(table, fingerprints, buckets):
                found |= (table[candidate] == fingerprints[:, None]).any(axis=1)
        return found

    def insert(self, keys: list[bytes]) -> None:
        """Insert keys, which must not already be in the set."""
        fingerprints, buckets = _fingerprints_and_buckets(keys)
        for n_inserted, (fingerprint, bucket) in enumerate(
            zip(fingerprints.tolist(), buckets.tolist())
        ):
            while not (
                self._tables
                and _insert_with_eviction(self._tables[-1], fingerprint, bucket)
            ):
                min_buckets = (
                    2 * len(self._tables[-1]) if self._tables else _INITIAL_BUCKETS
                )
                required_buckets = (
                    1
                    << (
                        (len(keys) - n_inserted) // (_SLOTS_PER_BUCKET - 1)
                    ).bit_length()
                )
                self._tables.append(
                    np.zeros(
                        (max(min_buckets, required_buckets), _SLOTS_PER_BUCKET), "<u2"
                    )
                )

    def delete(self, keys: list[bytes]) -> None:
        """Delete keys, which must be in the set."""
        fingerprints, buckets = _fingerprints_and_buckets(keys)
        for fingerprint, bucket in zip(fingerprints.tolist(), buckets.tolist()):
            # Search the largest table first: keys that collide there also collide in smaller ones.
            # If this removes a colliding key's entry, that key still matches this key's entry.
            for table in reversed(self._tables):
                if _replace_fingerprint(
                    table,
                    _candidate_buckets(table, fingerprint, bucket),
                    fingerprint,
                    0,
                ):
                    break
            else:
                raise KeyError("A key that is not in the filter cannot be deleted")
