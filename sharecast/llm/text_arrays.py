"""Texts as NumPy arrays of UTF-8 bytes, for work on all characters of an Arrow batch at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_PRIME = 0x9E3779B97F4A7C15
_powers = {False: np.ones(1, np.uint64), True: np.ones(1, np.uint64)}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end, and the len + 1 offsets between them; null is an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return data, at - at[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``max_bytes`` of text, at least one row each.

    Arrays over the bytes of one block then stay small however many rows Spark sends at once.
    """
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(at, at[start] + max_bytes, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the splitmix generator)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """At least n powers of an odd constant, or of its inverse, modulo 2**64."""
    if len(_powers[inverse]) < n:
        base = np.uint64(pow(_PRIME, -1, 2**64) if inverse else _PRIME)
        _powers[inverse] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * n, base)]), dtype=np.uint64)
    return _powers[inverse]


def word_bounds(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of word bytes; a text's end also ends its last word."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(letters * powers(int(lengths.max()))[place], first))
