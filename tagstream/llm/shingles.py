"""Word shingles as 64-bit hashes, computed with numpy over Arrow text buffers.

Words are maximal runs of bytes other than space, tab, LF, VT, FF and CR, with
``A-Z`` lower-cased. A text's shingles are its distinct runs of ``width`` words;
a text with fewer words has one shingle, its whole word sequence; a text
without words (or null) has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # bytes hashed at a time, so memory does not follow text size

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; much faster than ``np.unique`` on many short arrays."""
    ordered = np.sort(values)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) else ordered


def _byte_values() -> np.ndarray:
    values = mix64(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_SPACES] = 0
    return values


_VALUES = _byte_values()
_BASE = np.uint64(0xD6E8FEB86659FD93)


def _hash_block(data: np.ndarray, new_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes in ``data`` and where each word starts. ``new_text`` holds the
    positions at which another text begins, which also end a word."""
    inside = ~_SPACES[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[new_text] = inside[new_text]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.empty(0, np.uint64), at
    lengths = np.diff(at, append=len(data))
    place = np.arange(at[0], len(data)) - np.repeat(at, lengths)
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE, np.uint64))
    return mix64(np.add.reduceat(_VALUES[data[at[0] :]] * powers[place], at - at[0])), at


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows in them.
    Null rows are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return held[ends[0] : ends[-1]], ends - ends[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column in order, and for each row the
    offset of its first word (one more offset than rows)."""
    data, ends = text_buffer(texts)
    hashes, places, start = [], [], 0
    while start < len(data):
        stop = min(start + BLOCK_BYTES, len(data))
        while stop < len(data) and not _SPACES[data[stop]]:  # never cut a word
            ahead = np.flatnonzero(_SPACES[data[stop : stop + BLOCK_BYTES]])
            stop = stop + int(ahead[0]) if len(ahead) else min(stop + BLOCK_BYTES, len(data))
        inner = ends[(ends >= start) & (ends < stop)] - start
        found, at = _hash_block(data[start:stop], inner)
        hashes.append(found)
        places.append(at + start)
        start = stop
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), ends)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its shingles."""
    words, offsets = word_hashes(texts)
    for first, last in zip(offsets[:-1], offsets[1:], strict=True):
        own = words[first:last]
        size = min(width, len(own))
        if not size:
            yield own
            continue
        joined = np.full(len(own) - size + 1, size, np.uint64)
        for j in range(size):
            joined = joined * _BASE + own[j : len(own) - size + 1 + j]
        yield distinct(mix64(joined))
