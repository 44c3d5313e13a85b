"""Alarm thresholds and window settings, validated on construction."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class HealthThresholds:
    """Thresholds of the four health alarms.

    The tyre alarm fires when the window's mean pressure is at or below
    ``tyre``; the other three fire at or above their value. The checks match
    what a bus can physically report: pressure between 1.0 and 4.5 bar,
    battery temperature between 5 and 55 degrees, and positive counts.
    """

    tyre: float = 2.0
    engine: int = 12
    brake: int = 15
    battery: float = 45.0

    def __post_init__(self):
        if not (1.0 < float(self.tyre) < 4.5):
            raise ValueError(f"tyre threshold must lie strictly between 1.0 and 4.5 bar, got {self.tyre}")
        if not (5.0 < float(self.battery) < 55.0):
            raise ValueError(f"battery threshold must lie strictly between 5 and 55, got {self.battery}")
        for name in ("engine", "brake"):
            v = getattr(self, name)
            if isinstance(v, bool) or not isinstance(v, int) or v <= 0:
                raise ValueError(f"{name} threshold must be a positive integer, got {v!r}")


@dataclass(frozen=True)
class WindowSpec:
    """A sliding window: length and slide in milliseconds."""

    size_ms: int = 60_000
    slide_ms: int = 5_000

    def __post_init__(self):
        if self.size_ms <= 0 or self.slide_ms <= 0:
            raise ValueError("window size and slide must be positive")


HEALTH_WINDOW = WindowSpec(60_000, 5_000)
PROFILE_WINDOW = WindowSpec(10_000, 1_000)

# Event-time disorder the edge job tolerates, and how long late readings may still revise a window.
DISORDER_MS = 15_000
LATENESS_MS = 90_000

# The profile job's disorder bound.
PROFILE_DISORDER_MS = 10_000

# Profile alert rules: mean speed, tyre, engine count, brake count, battery mean.
PROFILE_ALERTS = {"speed": 15.0, "tyre": 1.5, "engine": 5, "brake": 5, "battery": 45.0}
