"""Vectorised work on the UTF-8 bytes of whole Arrow columns of texts.

A column is taken as one byte array plus the offsets of its texts, so words
are found, lower-cased and hashed for thousands of texts at once.  Words are
runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLOCK_BYTES = 8 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; a null text is empty."""
    filled = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    if not len(filled) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    data = np.frombuffer(filled.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about ``size`` text bytes (one row at least)."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pa.compute.binary_length(batch[column]).fill_null(0), np.int64))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words end where their text ends."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    solid = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1] | cut[1:-1]
    ends[:-1] &= ~solid[1:] | cut[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def narrow(values: np.ndarray) -> np.ndarray:
    """The same unsigned values in the smallest type that holds them; numpy sorts small types by radix."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range (FNV-1a with a final mix), longest ranges first inside."""
    lengths = ends - starts
    shorter = lengths.max(initial=0) - lengths
    order = np.argsort(narrow(shorter), kind="stable")
    position, falling = starts[order], -lengths[order]
    out = np.full(len(starts), 0xCBF29CE484222325, np.uint64)
    live = int(np.searchsorted(falling, 0, "left"))
    step = 0
    while live:
        part = out[:live]
        part ^= data[position[:live] + step]
        part *= np.uint64(0x100000001B3)
        step += 1
        live = int(np.searchsorted(falling[:live], -step, "left"))
    result = np.empty_like(out)
    result[order] = mixed(out)
    return result


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring bounds, 0 for empty ranges."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class Memo:
    """Id lists of byte strings, each solved once and kept by its 64-bit hash.

    ``solve`` maps a list of byte strings to their id lists.  Beyond ``limit``
    kept strings the memo starts anew, so its memory is bounded.
    """

    def __init__(self, solve: Callable[[list[bytes]], list[list[int]]], limit: int = 1_000_000):
        self.solve, self.limit = solve, limit
        self.forget()

    def forget(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.length, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each range."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        keys, first, inverse = np.unique(hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            lists = self.solve([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            length = np.fromiter(map(len, lists), np.int64, len(lists))
            flat = np.fromiter((i for ids in lists for i in ids), np.int32, int(length.sum()))
            at = len(self.ids) + np.cumsum(length) - length
            self.ids = np.concatenate([self.ids, flat])
            self.keys = np.concatenate([self.keys, keys[new]])
            order = np.argsort(self.keys)
            self.keys = self.keys[order]
            self.at = np.concatenate([self.at, at])[order]
            self.length = np.concatenate([self.length, length])[order]
        found = np.searchsorted(self.keys, keys)[inverse]
        length = self.length[found]
        return self.ids[ranges(self.at[found], length)], length


def shared(name: str, make: Callable[[], object]) -> object:
    """An object that successive tasks of one Python worker share; only the latest name is kept."""
    home = sys.modules.setdefault("_routewatch_shared", types.ModuleType("_routewatch_shared"))
    if getattr(home, "name", None) != name:
        home.name, home.value = name, make()
    return home.value
