"""Exact decimal arithmetic on sensor values.

Sensors report decimals (tyre pressure and temperatures carry two digits).
Summing them as doubles makes results depend on the order rows meet in a
task. Instead each value is scaled to a whole number of micro-units. Doubles add
whole numbers below 2^53 without error, so every partitioning gives the same
answer, and the mean is rounded with integer arithmetic, ties half up. Only sums
beyond that, which broken sensors send, are as exact as doubles are.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_DIGITS = 6
UNIT = 10 ** UNIT_DIGITS
EXACT = 2 ** 52     # twice a smaller total is still a whole number without error


def to_units(c) -> Column:
    """Value scaled to whole micro-units, as a double; null, NaN and infinite values give null."""
    c = (F.col(c) if isinstance(c, str) else c).cast("double")
    # Values carry at most a few decimals, so the scaled double sits next to
    # an integer and nearest-integer rounding (rint) is exact.
    return F.when(F.abs(c) <= sys.float_info.max / UNIT, F.rint(c * float(UNIT)))


def threshold_units(value: float) -> int:
    return int(round(value * UNIT))


def rounded_mean(total_units, n, digits: int = 4) -> Column:
    """Exact mean ``total/n`` rounded half up (away from zero) to ``digits`` decimals."""
    total_units = F.col(total_units) if isinstance(total_units, str) else total_units
    n = F.col(n) if isinstance(n, str) else n
    denom = (n.cast("long") * F.lit(10 ** (UNIT_DIGITS - digits))) * 2
    num = F.abs(total_units) * 2 + denom / 2
    num = num.try_cast("long")
    quotient = ((num - F.pmod(num, denom)) / denom).cast("long")
    signed = F.when(total_units < 0, -quotient).otherwise(quotient)
    beyond = F.round(total_units / n / float(UNIT), digits)
    return F.when(n > 0, F.when(F.abs(total_units) < EXACT, signed / float(10 ** digits)).otherwise(beyond))


def exact_mean(total_units, n) -> Column:
    """Exact mean ``total/n`` as the nearest double (no rounding to digits)."""
    total_units = F.col(total_units) if isinstance(total_units, str) else total_units
    n = F.col(n) if isinstance(n, str) else n
    return F.when(n > 0, total_units.cast("double") / (n.cast("double") * float(UNIT)))


def shortest_text(c) -> Column:
    """Shortest decimal text that reads back to the same double, e.g. ``3.0``."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double").cast("string")
