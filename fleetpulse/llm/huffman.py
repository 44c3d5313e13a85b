"""Canonical length-limited Huffman codes over numpy arrays."""

from __future__ import annotations

import numpy as np

LONGEST = 16
STRIDE = 64     # ids between two checkpoints


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Best code lengths of at most ``longest`` bits, by package-merge; 0 where the count is 0.

    Each level pairs up neighbours of the level before and sorts them among the symbols.
    Going back from the last level, a symbol's length is the number of levels in which it
    is among the items taken; these are always the first ones.
    """
    symbols = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    if len(symbols) > 1 << longest:
        raise ValueError(f"{len(symbols)} symbols need codes of more than {longest} bits")
    order = symbols[np.argsort(counts[symbols], kind="stable")]
    leaves = counts[order].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(longest):
        items = np.concatenate([leaves, packages])
        rank = np.argsort(items, kind="stable")
        levels.append(rank < len(leaves))
        items = items[rank]
        packages = items[0: len(items) // 2 * 2: 2] + items[1::2]
    taken = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:taken].sum())
        lengths[order[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


class Code:
    """Codes of a table of lengths: shorter first, then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        spans = 1 << (LONGEST - self.lengths[order])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (LONGEST - self.lengths[order])
        self.symbol = np.zeros(1 << LONGEST, np.uint32)
        self.step = np.ones(1 << LONGEST, np.int64)
        self.symbol[: spans.sum()], self.step[: spans.sum()] = np.repeat(order, spans), np.repeat(self.lengths[order], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Bits of all ids and the bit offset of every 64th one."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        words = starts >> 5
        shifted = self.codes[ids] << (64 - (starts & 31) - sizes).astype(np.uint64)
        heads = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        sums = np.add.reduceat(shifted, heads)      # bits of different ids never overlap
        out = np.zeros(len(sums) + 1, np.uint64)
        out[:-1] = sums >> np.uint64(32)
        out[1:] |= sums & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes(), starts[::STRIDE].astype(np.uint32)

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Read ids between all checkpoints side by side, one table look-up for each step."""
        words = np.append(np.frombuffer(bits, ">u4").astype(np.uint64), np.uint64(0))
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at = checkpoints.astype(np.int64)
        out = np.zeros((STRIDE, len(at)), np.uint32)
        for step in range(STRIDE):
            ahead = (pairs[np.minimum(at >> 5, len(pairs) - 1)] >> (64 - LONGEST - (at & 31)).astype(np.uint64)).astype(np.int64) & (1 << LONGEST) - 1
            out[step] = self.symbol[ahead]
            at += self.step[ahead]
        return out.T.ravel()[:count]
