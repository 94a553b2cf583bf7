"""Bit-packed integer arrays: fixed-width packing and Elias-Fano sequences."""

from __future__ import annotations

import json

import numpy as np

U = np.uint64
BYTES, TOPS = U(0x0101010101010101), U(0x8080808080808080)
# Position of the k-th one (from 0) in a byte, at index byte * 8 + k.
ONES = np.array([([i for i in range(8) if byte >> i & 1] + [0] * 8)[:8] for byte in range(256)], np.int64).ravel()


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Unsigned values of at most ``width`` bits, one after the other in 64-bit words."""
    if not width or not len(values):
        return np.zeros(1, U)
    bit = np.arange(len(values), dtype=np.int64) * width
    word, offset = bit >> 6, (bit & 63).astype(U)
    out = np.zeros(int(word[-1]) + 2, U)
    values = values.astype(U)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[first]] = np.bitwise_or.reduceat(values << offset, first)
    over = np.flatnonzero(offset + U(width) > U(64))
    out[word[over] + 1] |= values[over] >> (U(64) - offset[over])
    return out


def unpack(packed: np.ndarray, width: int, at: np.ndarray) -> np.ndarray:
    """The values at the given positions of an array made by ``pack``."""
    if not width:
        return np.zeros(len(at), U)
    bit = at.astype(np.int64) * width
    word, offset = bit >> 6, (bit & 63).astype(U)
    value = packed[word] >> offset | packed[word + 1] << (U(63) - offset) << U(1)
    return value if width == 64 else value & U((1 << width) - 1)


def bundle(meta: dict, arrays: dict[str, np.ndarray]) -> bytes:
    """One file of named arrays, each at a multiple of 8 bytes, behind a JSON header."""
    places, at = {}, 0
    for name, array in arrays.items():
        places[name] = [array.dtype.str, at, len(array)]
        at += -(-array.nbytes // 8) * 8
    head = json.dumps({"meta": meta, "arrays": places}).encode()
    head += b" " * (-len(head) % 8)
    body = b"".join(a.tobytes() + b"\0" * (-a.nbytes % 8) for a in arrays.values())
    return len(head).to_bytes(8, "little") + head + body


def unbundle(raw: np.ndarray) -> tuple[dict, dict[str, np.ndarray]]:
    """Header values and arrays of a ``bundle``, as views of its bytes."""
    size = int.from_bytes(raw[:8].tobytes(), "little")
    head = json.loads(raw[8:8 + size].tobytes())
    start = 8 + size
    views = {}
    for name, (kind, at, count) in head["arrays"].items():
        kind = np.dtype(kind)
        views[name] = raw[start + at:start + at + count * kind.itemsize].view(kind)
    return head["meta"], views


def elias_fano(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Code ascending distinct keys: packed low bits, and a bit vector of the high parts in unary.

    ``zeros`` counts the zeros before each word of the bit vector; with it the
    start of a high part's keys is found without a scan.
    """
    n = len(keys)
    top = int(keys[-1]) if n else 0
    width = max(0, (top // max(n, 1)).bit_length() - 1)
    high = (keys >> U(width)).astype(np.int64)
    ones = high + np.arange(n)
    size = (int(high[-1]) + 1 if n else 1) + n
    upper = np.zeros((size >> 6) + 1, U)
    if n:
        word = ones >> 6
        first = np.flatnonzero(np.diff(word, prepend=-1))
        upper[word[first]] = np.bitwise_or.reduceat(U(1) << (ones & 63).astype(U), first)
    zeros = np.cumsum(64 - np.bitwise_count(upper).astype(np.int64)) - (64 - np.bitwise_count(upper).astype(np.int64))
    return {"low": pack(keys & U((1 << width) - 1), width), "upper": upper, "zeros": zeros.astype(np.uint32),
            "shape": np.array([n, width, int(high[-1]) if n else -1], np.int64)}


def _zero(code: dict[str, np.ndarray], index: np.ndarray) -> np.ndarray:
    """Positions of the given zeros (counted from 0) in the bit vector."""
    word = np.searchsorted(code["zeros"], index.astype(np.uint32), "right") - 1
    rest = (index - code["zeros"][word]).astype(U)
    bits = ~code["upper"][word]
    # Each byte of ``upto`` counts the ones up to that byte; bytes whose count is at most ``rest`` lie before the place.
    upto = np.bitwise_count(bits.view(np.uint8)).view(U) * BYTES
    shift = np.bitwise_count(((rest * BYTES | TOPS) - upto) & TOPS).astype(U) << U(3)
    rest -= (upto << U(8)) >> shift & U(255)
    return word * 64 + shift.astype(np.int64) + ONES[(bits >> shift & U(255)) << U(3) | rest]


def _next_zero(code: dict[str, np.ndarray], place: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Positions of the given zeros, each the first one at or behind its ``place``."""
    bits = ~code["upper"][place >> 6] >> (place & 63).astype(U)
    out = place + np.bitwise_count(~bits & (bits - U(1)))
    far = np.flatnonzero(bits == 0)
    out[far] = _zero(code, index[far])
    return out


def successor(code: dict[str, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first stored key that is at least each given key, and whether it is equal."""
    n, width, highest = (int(x) for x in code["shape"])
    high = keys >> U(width)
    inside = high <= U(max(highest, 0)) if n else np.zeros(len(keys), bool)
    high = np.where(inside, high, U(0)).astype(np.int64)
    if n:
        first = np.where(high > 0, _zero(code, np.maximum(high - 1, 0)) + 1, 0)
        start, end = first - high, _next_zero(code, first, high) - high
    else:
        start = end = high
    low = keys & U((1 << width) - 1)
    open_ = np.flatnonzero(start < end)
    left, right, sought = start[open_], end[open_], low[open_]
    while len(open_):
        middle = (left + right) >> 1
        less = unpack(code["low"], width, middle) < sought
        left, right = np.where(less, middle + 1, left), np.where(less, right, middle)
        start[open_] = left
        more = np.flatnonzero(left < right)
        open_, left, right, sought = open_[more], left[more], right[more], sought[more]
    equal = inside & (start < end)
    at = np.flatnonzero(equal)
    equal[at] = unpack(code["low"], width, start[at]) == low[at]
    return np.where(inside, start, n), equal
