"""Cleaning, delivery repair, ridership and jobs with several outputs, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import os
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

import brute
from fleetpulse.operators import ridership
from fleetpulse.operators.delivery import TWIN_TOPICS, missing_deliveries
from fleetpulse.operators.health import vehicle_health
from fleetpulse.operators.readings import health_readings
from fleetpulse.plans import health, ingest, reports, streams

ROME = ZoneInfo("Europe/Rome")
LEVELS = {"pessimo", "mediocre", "cattivo", "accettabile", "buono", "ottimo", "eccellente"}
LATITUDES, LONGITUDES = (44.49321, 44.83591), (11.27662, 11.61932)


def _rows(spark, folder, table):
    return [r.asDict(recursive=True) for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]


def _within(value, low, high):
    return value if value is not None and low <= value <= high else None


def _place(gps):
    gps = gps or {}
    place = _within(gps.get("latitude"), *LATITUDES), _within(gps.get("longitude"), *LONGITUDES)
    return (None, None) if None in place else place


def _clean(row):
    m = row["collected_metrics"]
    hybrid, electric, termic, air = (m[k] for k in ("hybrid", "electric", "termic", "environmental"))
    battery = hybrid if hybrid is not None else electric or {}
    fuel = _within(termic["fuel_level"], 0, 480) if termic is not None else _within((hybrid or {}).get("fuel_level"), 0, 400)
    status = [(m[k] or "").strip().lower() for k in ("brake_status", "engine_status")]
    return (*_place(m["gps"]), "hybrid" if hybrid is not None else "electric" if electric is not None else "termic",
            _within(m["speed"], 0, 100), _within(m["tyre_pressure"], 1, 4.5), *(s if s in LEVELS else None for s in status), _within(m["num_psg"], 0, 75),
            _within((air or {}).get("temperature"), -5, 30), _within((air or {}).get("humidity"), 0, 100), fuel,
            _within(battery.get("battery_level"), 0, 100), _within(battery.get("battery_temperature"), 5, 55))


def test_clean_readings_equal_plain(spark, odd_dir, tmp_path):
    rows = _rows(spark, odd_dir, "telemetry")
    first = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["timestamp"] is not None and r["collected_metrics"] is not None:
            key = r["license_plate"].strip().upper(), brute.event_ms(r["timestamp"]), repr(r["collected_metrics"])
            first.setdefault(key, (*key[:2], r["seq"], *_clean(r)))
    found = ingest.telemetry_clean_job(spark, odd_dir, str(tmp_path))
    order = ["license_plate", "event_ms", "seq", "latitude", "longitude", "type", "speed", "tyre_pressure", "brake_status", "engine_status", "num_psg",
             "temperature", "humidity", "fuel_level", "battery_level", "battery_temperature"]
    assert {r["seq"]: tuple(r[c] for c in order) for r in found.collect()} == {r[2]: r for r in first.values()}
    aside = spark.read.parquet(str(tmp_path / "quarantine")).groupBy("reason").count().collect()
    assert sum(r["count"] for r in aside) == sum(r["timestamp"] is None or r["collected_metrics"] is None for r in rows)


def test_missing_deliveries_equal_plain_and_end_with_the_repair(spark, odd_dir, tmp_path):
    other = {a: b for pair in TWIN_TOPICS for a, b in (pair, pair[::-1])}
    held = collections.defaultdict(list)
    for r in _rows(spark, odd_dir, "broker_records"):
        if r["topic"] in other and r["value"] is not None:
            held[r["topic"], bytes(r["value"])].append((r["timestamp"], r["partition"], r["offset"]))
    expected = sorted((topic, *min(at)[1:], other[topic], len(at)) for (topic, value), at in held.items() if (other[topic], value) not in held)
    assert expected and sorted(map(tuple, ingest.delivery_repair_job(spark, odd_dir, str(tmp_path)).collect())) == expected
    records = spark.read.parquet(f"{odd_dir}/broker_records.parquet").select("topic", "partition", "offset", "timestamp", "value")
    sent = spark.read.parquet(str(tmp_path)).select(F.col("missing_from").alias("topic"), "partition", (F.col("offset") + 10 ** 12).alias("offset"), F.current_timestamp().alias("timestamp"), "value")
    assert missing_deliveries(records.unionByName(sent)).isEmpty()


def _geohash(latitude, longitude):
    spans, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for at in range(30):
        span, value = spans[at % 2], (longitude, latitude)[at % 2]
        middle = sum(span) / 2
        bits += "1" if value >= middle else "0"
        span[value < middle] = middle
    return "".join("0123456789bcdefghjkmnpqrstuvwxyz"[int(bits[i: i + 5], 2)] for i in range(0, 30, 5))


def test_geohash_of_known_places(spark):
    places = spark.createDataFrame([(57.64911, 10.40744), (44.49381, 11.33875), (-25.38262, -49.26561)], "a double, b double")
    found = [r[0] for r in places.select(ridership.geohash(ridership.map_cell(F.col("a"), F.col("b")))).collect()]
    assert found == ["u4pruy", _geohash(44.49381, 11.33875), "6gkzwg"]


def test_ridership_equals_plain(spark, odd_dir):
    by_plate = collections.defaultdict(list)
    for r in _rows(spark, odd_dir, "telemetry"):
        if r["timestamp"] is not None:
            by_plate[r["license_plate"]].append((brute.event_ms(r["timestamp"]), r["seq"], r["collected_metrics"] or {}))
    expected = collections.defaultdict(lambda: [0, 0])
    for rows in by_plate.values():
        riders = last = None
        for ms, _, m in sorted(rows, key=lambda r: r[:2]):
            if last is not None and ms - last > 120_000:
                riders = None
            last = ms
            now = _within(m.get("num_psg"), 0, 75)
            if now is None:
                continue
            if riders is not None and now != riders:
                place = _place(m["gps"])
                hour = dt.datetime.fromtimestamp(ms / 1000, ROME).hour
                expected[None if None in place else _geohash(*place), hour][now < riders] += abs(now - riders)
            riders = now
    assert expected and {(r.area, r.hour): [r.boardings, r.alightings] for r in reports.ridership_map(spark, odd_dir).collect()} == expected


def test_alarm_count_goes_on_after_a_restart(spark, odd_dir, tmp_path):
    expected = {tuple(r) for r in streams.running_alarm_count(spark, odd_dir).collect()}
    alarms = spark.read.parquet(f"{odd_dir}/alarm_events.parquet")
    cuts = [0, *alarms.approxQuantile("seq", [0.3, 0.6], 0), 10 ** 12]
    for low, high in zip(cuts, cuts[1:]):       # the message on a cut comes again in the next part
        alarms.filter(F.col("seq").between(low, high)).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / "alarm_events.parquet"))
        found = streams.running_alarm_count(spark, str(tmp_path / "in"), str(tmp_path / "work"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_every_alarm_kind_has_its_output(spark, sf_small, tmp_path):
    found = health.alarm_feeds(spark, sf_small, str(tmp_path)).groupBy("alarm_kind").count().collect()
    summary = health.vehicle_health(spark, sf_small)
    for kind, flag in {"tyre": "alarm_tyre_press", "engine": "alarm_engine_stat", "brake": "alarm_brake_stat", "battery": "alarm_battery_temp"}.items():
        n = summary.filter(flag).count()
        assert dict(map(tuple, found)).get(kind, 0) == n
        assert not n or spark.read.parquet(str(tmp_path / f"alarm_kind={kind}")).count() == n


def test_readings_and_rejects_share_no_record(spark, odd_dir, tmp_path):
    readings = ingest.parse_telemetry(spark, odd_dir, str(tmp_path))
    rejects = spark.read.parquet(str(tmp_path / "outcome=reject")).select("topic", "partition", "offset", "reason", "value_text")
    assert sorted(map(repr, rejects.collect())) == sorted(map(repr, ingest.parse_rejects(spark, odd_dir).collect()))
    records = spark.read.parquet(f"{odd_dir}/broker_records.parquet").filter("topic like 'fleet.telemetry.%'").count()
    assert readings.count() + rejects.count() == records


def test_lookup_by_plate_skips_row_groups(spark, tmp_path):
    folder = str(tmp_path / "in")
    rows = spark.range(40_000).select(F.col("id").alias("seq"), F.format_string("BB%05dBB", F.col("id") % 4000).alias("license_plate"),
                                      (F.lit(1.77e9) + F.col("id")).alias("timestamp"), F.struct(F.lit(1.0).alias("speed")).alias("collected_metrics"))
    rows.repartitionByRange(8, "license_plate").write.parquet(f"{folder}/telemetry.parquet")
    ingest.store_telemetry_documents(spark, folder, str(tmp_path / "documents"))
    hits = ingest.find_documents(spark, folder, "BB00007BB", str(tmp_path / "documents"))
    plan = hits._jdf.queryExecution().executedPlan()
    assert plan.executeCollect() is not None
    scanned = plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    assert hits.count() == 10 and 10 <= scanned < 20_000


@pytest.mark.parametrize("values, mean", [([1e14, 2e14], 1.5e14), ([2.0, 1e10, float("nan")], 5000000001.0), ([2.0, 2.0001], 2.0001)])
def test_very_large_values_stay_in_the_mean(spark, sf_small, values, mean):
    telemetry = spark.read.parquet(f"{sf_small}/telemetry.parquet").filter("collected_metrics is not null").limit(1)
    made = telemetry.crossJoin(spark.createDataFrame([(v,) for v in values], "v double")).withColumns(
        {"timestamp": F.lit(1.7743e9), "collected_metrics": F.col("collected_metrics").withField("tyre_pressure", F.col("v"))})
    assert {r[0] for r in vehicle_health(health_readings(made)).select("avg_tyre_press").collect()} == {mean}
