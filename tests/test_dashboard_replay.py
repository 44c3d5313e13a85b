"""Dashboard frames, and readings of odd numbers, against plain Python."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from fleetpulse.operators.ingest import parse_telemetry
from fleetpulse.operators.replay import completed_windows
from fleetpulse.plans import streams


def _frames(rows):
    """Frame, time shown, plate and the offset of the summary shown, by one pass over the summaries in order."""
    parsed = []
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["offset"])):
        try:
            value = json.loads(bytes(r["value"]).decode())
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict) and isinstance(value.get("license_plate"), str) and isinstance(value.get("window_end"), (int, float)):
            parsed.append((int(value["window_end"]), value, r))
    waiting, drawn, found = {}, set(), []
    for end, value, r in parsed:
        for ready in sorted(e for e in waiting if e < end):
            drawn.add(ready)
            found += [(1 + len(drawn) - 1, r["timestamp"], plate, shown) for plate, shown in waiting.pop(ready).items()]
        if end not in drawn:
            waiting.setdefault(end, {})[value["license_plate"]] = value
    return found


@pytest.fixture(scope="module")
def topic(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/summary_replay.parquet")


def test_frames_equal_one_pass(spark, sf_small, topic, tmp_path):
    expected = {(f, plate): (at, shown) for f, at, plate, shown in _frames(topic.collect())}
    found = {(r["frame"], r["license_plate"]): r for r in streams.dashboard_refresh(spark, sf_small).collect()}
    assert found.keys() == expected.keys() and len(found) > 10
    for key, (at, shown) in expected.items():
        assert found[key]["shown_at"] == at
        if found[key]["plate"]:
            assert found[key]["engine_count"] == str(shown["count_engine_stat"]) and found[key]["tyre_pressure"] == f"{float(shown['avg_tyre_press'])} bar"
    folder = f"{tmp_path}/in/summary_replay.parquet"
    topic.repartition(5).write.parquet(folder)
    cut = streams.dashboard_refresh(spark, f"{tmp_path}/in", files_per_batch=1)
    assert {(r["frame"], r["license_plate"]): r for r in cut.collect()} == found


def test_completing_summary_is_found_over_long_gaps(spark):
    """Pauses of seconds to years between summaries, made up for the test."""
    steps = [0, 1, 1, 70, 9_000, 9_000, 2_000_000, 2_000_001, 90_000_000, 90_000_900, 400_000_000]
    ends = [5, 3, 5, 4, 2, 9, 1, 7, 8, 12, 10]
    rows = [((at * 1_000_000, i), end) for i, (at, end) in enumerate(zip(steps, ends))]
    found = completed_windows(spark.createDataFrame(rows, "place struct<at: long, offset: long>, window_end long"))
    expected = {}
    for i, end in enumerate(ends):
        later = [j for j in range(i + 1, len(ends)) if ends[j] > end]
        if end not in ends[:i] and later:
            expected[end] = later[0]
    assert {r["window_end"]: r["done"]["offset"] for r in found.collect()} == expected
