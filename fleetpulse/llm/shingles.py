"""Sets of hashed word shingles of a text."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ (values >> _SHIFT)) * _ODD
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> _SHIFT)


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hash of every window of ``size`` words, in order; of all words when there are fewer."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    out = hashes[: len(words) - size + 1].copy()
    for offset in range(1, size):
        out = mixed(out) + hashes[offset: offset + len(out)]
    return mixed(out)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct shingles: windows of five words, with A-Z in lower case.

    White space is the six ASCII characters that ``bytes.split`` knows. A text with
    fewer words has one shingle, a text without words none.
    """
    words = (text or b"").lower().split()
    return np.unique(window_hashes(words, WORDS)) if words else np.empty(0, np.uint64)
