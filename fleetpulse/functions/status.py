"""The seven status levels reported for engine and brakes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status levels as the devices send them, worst first.
STATUS_LEVELS = ["pessimo", "mediocre", "cattivo", "accettabile", "buono", "ottimo", "eccellente"]

# Levels the main health job counts as critical.
CRITICAL = ["pessimo", "mediocre"]

# Levels the 10 s profile job counts as critical.
PROFILE_CRITICAL = ["pessimo", "mediocre", "cattivo"]


def status_rank(c) -> Column:
    """1-based position on the level list, null for unknown or null text."""
    c = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(s) for s in STATUS_LEVELS]), c)
    return F.when(pos > 0, pos)


def is_known_status(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isin(STATUS_LEVELS)
