"""Plain-Python statements of the order-dependent rules, used to check the Spark jobs."""

from __future__ import annotations

import math


def event_ms(ts, null_as_zero=True):
    if ts is None:
        if not null_as_zero:
            return None
        ts = 0.0
    v = ts * 1000.0 if ts < 1e12 else ts
    return int(math.trunc(v))


def prior_max(rows, order_key, value_key):
    """For each row, max value among rows with strictly smaller order (rows sharing order see the same)."""
    rows = sorted(rows, key=lambda r: r[order_key])
    out = {}
    best = None
    i = 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][order_key] == rows[i][order_key]:
            j += 1
        for r in rows[i:j]:
            out[id(r)] = best
        for r in rows[i:j]:
            v = r[value_key]
            if v is not None:
                best = v if best is None else max(best, v)
        i = j
    return out


def kept_messages(rows, horizon_us=20_000_000):
    """Sequential redelivery filter over (seq, mid, dup, t in microseconds) rows; returns kept seqs."""
    times = {}
    kept = []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["dup"] and any(0 <= r["t"] - t <= horizon_us for t in times.get(r["mid"], [])):
            continue
        kept.append(r["seq"])
        times.setdefault(r["mid"], []).append(r["t"])
    return kept


def text_lines(text):
    import re
    if text is None:
        return []
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts
