"""A minimal perfect hash over a fixed set of byte strings, looked up in bulk."""

from __future__ import annotations

import numpy as np

from tagstream.llm.shingles import mix64

_BASE = np.uint64(0xD6E8FEB86659FD93)
_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def string_hashes(strings: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each string."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    data = np.frombuffer(b"".join(strings), np.uint8)
    sums = np.zeros(len(strings), np.uint64)
    if len(data):
        place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
        held = lengths > 0
        sums[held] = np.add.reduceat(_VALUES[data] * powers[place], (np.cumsum(lengths) - lengths)[held])
    return mix64(sums + lengths.astype(np.uint64))


class PerfectHash:
    """Gives each of n distinct keys its own slot from 0 to n - 1.

    Keys fall into small buckets. The largest buckets come first, each with the
    first displacement that moves its keys to free slots; buckets of one key
    point straight at a slot that is left. Each slot keeps its key, so a string
    that is no key is told apart by one comparison."""

    TRIES = 256

    def __init__(self, keys: list[bytes]) -> None:
        hashes = string_hashes(keys)
        self.size = len(keys)
        self.moves = np.zeros(self.size // 4 + 1, np.int64)
        slot_of = np.full(self.size, -1)
        taken = np.zeros(self.size, bool)
        bucket = self._bucket(hashes)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if self.size else []
        groups.sort(key=len, reverse=True)
        shared = [g for g in groups if len(g) > 1]
        for group in shared:
            first = 1
            while True:
                tries = np.arange(first, first + self.TRIES)
                slots = np.sort(self._slot(hashes[group][None, :], tries[:, None]), axis=1)
                fits = ~taken[slots].any(1) & (np.diff(slots, axis=1) > 0).all(1)
                if fits.any():
                    break
                first += self.TRIES
            move = tries[fits.argmax()]
            slot_of[group] = self._slot(hashes[group], move)
            taken[slot_of[group]] = True
            self.moves[bucket[group[0]]] = move
        for group, slot in zip(groups[len(shared) :], np.flatnonzero(~taken), strict=True):
            slot_of[group] = slot
            self.moves[bucket[group[0]]] = -slot - 1
        self.key_at: list[bytes] = [b""] * self.size
        self.index_at = np.argsort(slot_of)
        for slot, index in enumerate(self.index_at):
            self.key_at[slot] = keys[index]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self.moves))).astype(np.int64)

    def _slot(self, hashes: np.ndarray, move: np.ndarray) -> np.ndarray:
        moved = mix64(hashes ^ (np.asarray(move).astype(np.uint64) * _BASE))
        return (moved % np.uint64(self.size)).astype(np.int64)

    def find(self, strings: list[bytes]) -> list[int]:
        """The position of each string among the keys, or -1."""
        if not self.size or not strings:
            return [-1] * len(strings)
        hashes = string_hashes(strings)
        move = self.moves[self._bucket(hashes)]
        slots = np.where(move < 0, -move - 1, self._slot(hashes, move))
        index = self.index_at[slots].tolist()
        return [i if self.key_at[s] == x else -1 for i, s, x in zip(index, slots.tolist(), strings, strict=True)]
