"""Words of many texts at once, as positions and hashes in one byte array.

UTF-8 keeps ASCII bytes apart from all others, so word classes made of ASCII
characters and "everything else" can be decided byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: True for every byte but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
#: True for digits, lower-case ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isdigit() or "a" <= chr(b) <= "z" for b in range(256)])

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C13  # odd, so its powers can be inverted modulo 2**64
_SYMBOLS = np.random.default_rng(20240401).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 20


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK + 1, base & _MASK, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Texts:
    """The texts of a column, nulls as empty, in one byte array with a line feed after each."""

    def __init__(self, column: pa.Array, lower: bool = False):
        items = [x or b"" for x in column.cast(pa.binary()).to_pylist()]
        joined = b"\n".join([*items, b""])
        self.data = np.frombuffer(joined.translate(ASCII_LOWER) if lower else joined, dtype=np.uint8)
        lengths = np.fromiter(map(len, items), dtype=np.int64, count=len(items))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths

    def __len__(self) -> int:
        return len(self.starts)

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes for which ``member`` is true."""
        inside = np.concatenate(([False], member[self.data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[::2], edges[1::2]

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """The sum of ``flags`` (one for each byte) over each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.ends] - total[self.starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit polynomial hash of each span; spans are in order and do not overlap."""
        out = np.zeros(len(starts), dtype=np.uint64)
        i = 0
        while i < len(starts):
            base = starts[i]
            j = max(i + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
            if ends[i] - base > _BLOCK:  # one very long span: fold its blocks
                value = 0
                for at in range(int(base), int(ends[i]), _BLOCK):
                    part = _SYMBOLS[self.data[at : min(at + _BLOCK, int(ends[i]))]]
                    value = (value * 0x100000001B3 + int(np.sum(part * _UP[: len(part)], dtype=np.uint64))) & _MASK
                out[i] = value
            else:
                part = _SYMBOLS[self.data[base : ends[j - 1]]]
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * _UP[: len(part)], dtype=np.uint64)))
                s, e = starts[i:j] - base, ends[i:j] - base
                out[i:j] = (total[e] - total[s]) * _DOWN[s]
            i = j
        return mix(out)
