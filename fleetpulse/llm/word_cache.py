"""A bounded memory of encoded words inside a Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable

PART = 30_000


class WordCache(dict):
    """Maps words to what ``encode`` makes of them; emptied when it would pass ``limit`` words."""

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = 400_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def learn(self, texts: list[list[str]]) -> None:
        """Encode all words of a batch that are still unknown, in parts of up to 30,000."""
        words = set().union(*texts)
        unknown = {w for w in words if w not in self}      # a set difference would walk through all known words
        if len(self) + len(unknown) > self.limit:
            self.clear()
            unknown = words
        ordered = list(unknown)
        for at in range(0, len(ordered), PART):
            part = ordered[at: at + PART]
            self.update(zip(part, self.encode(part)))
