"""Words of whole Arrow text columns as numpy arrays, without a Python loop over texts.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Each word gets a 64-bit hash of its bytes and length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
MARK = np.zeros(256, dtype=bool)
MARK[[*b".,;:!?"]] = True
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCK_BYTES = 1 << 20
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Cut a text column into runs of rows of about ``size`` bytes.

    Yields the first row's number, the run's UTF-8 bytes and the rows' byte
    offsets in them. A null is an empty text; a longer text is a run of its own.
    Arrow's memory that is free after the last run goes back to the system, as
    Python workers live long and several share an executor's memory.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(texts))
        start, end = int(offsets[first]), int(offsets[last])
        yield first, data[start:end].to_pybytes() if end > start else b"", offsets[first : last + 1] - start
        first = last
    del texts, data, offsets
    pa.default_memory_pool().release_unused()


def find_words(
    data: bytes, offsets: np.ndarray, marks_apart: bool = False, between: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each row's end (first entry 0).

    ``marks_apart`` also cuts between an ASCII letter and a ``.,;:!?`` next to it.
    ``between`` tells for each of the 256 bytes whether it stands between words.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = between[raw]
    cut = np.ones(len(raw) + 1, dtype=bool)
    np.logical_or(space[:-1], space[1:], out=cut[1:-1])
    if marks_apart:
        letter, mark = LETTER[raw], MARK[raw]
        cut[1:-1] |= (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
    cut[offsets] = True
    starts = np.flatnonzero(~space & cut[:-1])
    ends = np.flatnonzero(~space & cut[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of byte spans, read eight bytes at a time."""
    padded = data + bytes(8)
    eights = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    h = mix(left.astype(np.uint64) + np.uint64(seed))
    h = (h ^ (eights[starts] & _KEEP[np.minimum(left, 8)])) * _MULTIPLIER
    h ^= h >> np.uint64(29)
    longer, at = np.flatnonzero(left > 8), 8
    while len(longer):
        part = eights[starts[longer] + at] & _KEEP[np.minimum(left[longer] - at, 8)]
        more = (h[longer] ^ part) * _MULTIPLIER
        h[longer] = more ^ (more >> np.uint64(29))
        at += 8
        longer = longer[left[longer] > at]
    return mix(h)
