"""64-bit codes for words and word shingles, the same in every process."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS = np.cumprod(np.full(4096, 0x100000001B3, np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def word_codes(text: str | None, lower: bool = False) -> np.ndarray:
    """A code for each word of a text, in order; words end at ASCII white space.
    ``lower`` ignores the case of A to Z."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    visible = ~_SPACE[raw]
    starts = np.flatnonzero(visible & ~np.concatenate(([False], visible[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    begins = np.concatenate(([0], starts))
    place = np.arange(len(raw)) - np.repeat(begins, np.diff(begins, append=len(raw)))
    codes = _CODE[_LOWER[raw] if lower else raw] * _POWERS[place & 4095]
    codes[~visible] = 0
    return np.add.reduceat(codes, starts)
