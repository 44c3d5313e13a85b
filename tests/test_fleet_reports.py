"""Trips, roll-ups, thresholds, training rows and live positions against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import math
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

import brute
from fleetpulse.operators import rollups
from fleetpulse.operators.ingest import parse_telemetry
from fleetpulse.plans import health, reports, streams

ROME = ZoneInfo("Europe/Rome")
HOUR = 3_600_000
BOX = ((44.49321, 44.83591), (11.27662, 11.61932))


def _inside(gps):
    return gps and None not in (gps["latitude"], gps["longitude"]) and BOX[0][0] <= gps["latitude"] <= BOX[0][1] and BOX[1][0] <= gps["longitude"] <= BOX[1][1]


def _km(a, b):
    la, lb = math.radians(a["latitude"]), math.radians(b["latitude"])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b["longitude"] - a["longitude"]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.fixture(scope="module")
def readings(spark, odd_dir):
    rows = [r.asDict(recursive=True) for r in spark.read.parquet(f"{odd_dir}/telemetry.parquet").collect()]
    return [r | {"ms": brute.event_ms(r["timestamp"])} for r in rows if r["timestamp"] is not None]


def _trips(readings):
    by_plate = collections.defaultdict(list)
    for r in readings:
        by_plate[r["license_plate"]].append(r)
    found = []
    for plate, rows in by_plate.items():
        rows.sort(key=lambda r: (r["ms"], r["seq"]))
        groups = []
        for r in rows:
            if not groups or r["ms"] - groups[-1][-1]["ms"] > 120_000:
                groups.append([])
            groups[-1].append(r)
        for g in groups:
            metrics = [r["collected_metrics"] or {} for r in g]
            places = [m["gps"] for m in metrics if _inside(m.get("gps"))]
            levels = [(m.get("termic") or {}).get("fuel_level") for m in metrics]
            levels = [x if x is not None else (m.get("hybrid") or {}).get("fuel_level") for x, m in zip(levels, metrics)]
            levels = [x for x in levels if x is not None]
            riders = [m["num_psg"] for m in metrics if m.get("num_psg") is not None]
            found.append((plate, g[0]["ms"], g[-1]["ms"], len(g), max(riders, default=None), sum(map(_km, places, places[1:])),
                          sum(max(0, a - b) for a, b in zip(levels, levels[1:])) if levels else None))
    return found


def _same(found, expected):
    assert len(found) == len(expected)
    for a, b in zip(sorted(found, key=repr), sorted(expected, key=repr)):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert x == y or (isinstance(x, float) and isinstance(y, (int, float)) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-7)), (a, b)


def test_depot_report_equals_plain(spark, odd_dir, readings):
    depots = {r["license_plate"]: r["depot"] for r in spark.read.parquet(f"{odd_dir}/vehicles.parquet").collect()}
    day = lambda ms: dt.datetime.fromtimestamp(ms / 1000, ROME).date()
    expected = collections.defaultdict(lambda: [set(), 0, 0.0, 0.0, 0])
    for plate, start, _, _, _, km, fuel in _trips(readings):
        row = expected[depots.get(plate), day(start)]
        row[0].add(plate)
        row[1], row[2], row[3] = row[1] + 1, row[2] + km, row[3] + (fuel or 0)
    for r in {r["seq"]: r for r in spark.read.parquet(f"{odd_dir}/alarm_events.parquet").collect()}.values():
        expected[depots.get(r["license_plate"]), day(brute.event_ms(r["timestamp"]))][4] += 1
    found = {(r["depot"], r["day"]): tuple(r)[2:] for r in reports.depot_daily_report(spark, odd_dir).collect()}
    assert found.keys() == expected.keys()
    for k, (plates, n, km, fuel, alarms) in expected.items():
        got = found[k]
        assert (got[0], got[1], got[4]) == (len(plates), n, alarms)
        assert math.isclose(got[2], km, rel_tol=1e-6, abs_tol=1e-3) and math.isclose(got[3], fuel, rel_tol=1e-6, abs_tol=1e-6)


def test_rollup_equals_plain(spark, odd_dir, readings, tmp_path):
    held = collections.defaultdict(list)
    for r in readings:
        m = r["collected_metrics"] or {}
        battery, fuel, air = m.get("hybrid") or m.get("electric") or {}, m.get("termic") or m.get("hybrid") or {}, m.get("environmental") or {}
        values = {"speed": m.get("speed"), "tyre_pressure": m.get("tyre_pressure"), "num_psg": m.get("num_psg"), "temperature": air.get("temperature"),
                  "humidity": air.get("humidity"), "battery_level": battery.get("battery_level"), "battery_temperature": battery.get("battery_temperature"), "fuel_level": fuel.get("fuel_level")}
        local = dt.datetime.fromtimestamp(r["ms"] / 1000, ROME).replace(hour=0, minute=0, second=0, microsecond=0, fold=0)
        starts = {"minute": r["ms"] // 60_000 * 60_000, "hour": r["ms"] // HOUR * HOUR, "day": int(local.timestamp() * 1000)}
        for name, value in values.items():
            if value is not None:
                for resolution, start in starts.items():
                    held[r["license_plate"], resolution, start, name].append(value)
    found = reports.telemetry_rollup_job(spark, odd_dir, str(tmp_path)).withColumn("bucket_start", F.unix_millis("bucket_start"))
    _same([tuple(r) for r in found.collect()], [(*k, len(v), float(min(v)), sum(v) / len(v), float(max(v))) for k, v in held.items()])
    assert all(spark.read.parquet(f"{tmp_path}/{r}").count() for r in ("minute", "hour", "day"))


def test_thresholds_equal_window_flags(spark, odd_dir):
    summary = [r.asDict() for r in health.vehicle_health(spark, odd_dir).collect()]
    found = {(r["alarm_kind"], float(r["threshold"])): (r["windows"], r["vehicles"]) for r in reports.threshold_sweep(spark, odd_dir).collect()}
    for kind, at, flag in (("tyre", 2.0, "alarm_tyre_press"), ("engine", 12, "alarm_engine_stat"), ("brake", 15, "alarm_brake_stat"), ("battery", 45, "alarm_battery_temp")):
        flagged = [r["license_plate"] for r in summary if r[flag]]
        assert found.get((kind, at), (0, 0)) == (len(flagged), len(set(flagged)))
    for kind, column in (("engine", "count_engine_stat"), ("brake", "count_brake_stat")):
        most = max(r[column] for r in summary)
        assert {t for k, t in found if k == kind} == set(range(1, most + 1))
        for t in range(1, most + 1):
            flagged = [r["license_plate"] for r in summary if r[column] >= t]
            assert found[kind, t] == (len(flagged), len(set(flagged)))
    assert sorted(t for k, t in found if k == "tyre") == [t / 10 for t in range(11, 45)] and sum(k == "battery" for k, _ in found) == 49


def test_training_rows_equal_plain(spark, odd_dir, readings):
    distinct = {r["seq"]: r for r in readings}.values()
    alarms = {(r["license_plate"], brute.event_ms(r["timestamp"])) for r in spark.read.parquet(f"{odd_dir}/alarm_events.parquet").collect() if r["type"] == "enginelight"}
    by_hour = collections.defaultdict(list)
    for r in distinct:
        by_hour[r["license_plate"], r["ms"] // HOUR * HOUR].append(r["collected_metrics"] or {})
    last, expected = max(r["ms"] for r in distinct), []
    for (plate, hour), rows in by_hour.items():
        end = hour + HOUR
        label = True if any(p == plate and end <= t < end + 24 * HOUR for p, t in alarms) else None if end + 24 * HOUR > last else False
        speeds = [m["speed"] for m in rows if m.get("speed") is not None]
        heat = [x for m in rows if (x := (m.get("hybrid") or m.get("electric") or {}).get("battery_temperature")) is not None]
        expected.append((plate, hour, len(rows), sum(speeds) / len(speeds) if speeds else None, min((m["tyre_pressure"] for m in rows if m.get("tyre_pressure") is not None), default=None),
                         *(sum(m.get(s) in ("pessimo", "mediocre") for m in rows) for s in ("engine_status", "brake_status")), max(heat, default=None), label))
    found = reports.engine_alarm_dataset_job(spark, odd_dir).withColumn("hour", F.unix_millis("hour"))
    _same([tuple(r) for r in found.collect()], expected)


def test_positions_do_not_depend_on_batches(spark, odd_dir, tmp_path):
    records = spark.read.parquet(f"{odd_dir}/broker_records.parquet")
    times = {(r["topic"], r["partition"], r["offset"]): r["timestamp"] for r in records.select("topic", "partition", "offset", "timestamp").collect()}
    newest = {}
    for r in parse_telemetry(records.filter(F.col("topic").startswith("fleet.telemetry"))).collect():
        place = (r["topic"], r["partition"], r["offset"])
        if r["license_plate"] is not None and _inside(r.asDict()):
            rank = (r["event_ms"], times[place], *place)
            if r["license_plate"] not in newest or newest[r["license_plate"]][0] < rank:
                newest[r["license_plate"]] = rank, tuple(r[c] for c in ("license_plate", "event_ms", "latitude", "longitude", "type", "speed", "num_psg"))
    expected = sorted(row for _, row in newest.values())
    assert sorted(map(tuple, streams.live_positions_job(spark, odd_dir).collect())) == expected
    folder = tmp_path / "in" / "broker_records.parquet"
    for part in (2, 0, 1):      # newest records first, and a restart before the last part
        records.filter(F.pmod(F.hash("offset"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(str(folder))
        found = streams.live_positions_job(spark, str(tmp_path / "in"), str(tmp_path / "work"), files_per_batch=1)
    assert sorted(map(tuple, found.collect())) == expected
