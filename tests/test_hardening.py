"""Inputs that recorded data rarely holds: broken payloads, far-off clocks, late copies, repeated runs. All made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.functions.json import is_json_object, numeric_text, payload_text
from fleetpulse.operators import health as H
from fleetpulse.operators import ingest as I
from fleetpulse.operators.reporting import alarm_episodes
from fleetpulse.plans import streams
from fleetpulse.sources.tables import telemetry


def test_only_whole_json_objects_count(spark):
    cases = {'{"a":1}': True, ' {"a":{"b":[1]}} ': True, '{"a":1,"a":2}': True, '{"a":1} x': False, '{"a":1}{"b":2}': False, "{'a':1}": False,
             "[1]": False, "3": False, '"{}"': False, '{"a":': False, "": False, "{}": True}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r[0]: r[1] for r in df.select("t", is_json_object("t")).collect()} == cases


def test_numbers_and_bytes(spark):
    df = spark.createDataFrame([("12",), ("-1.5e3",), ("12d",), ("NaN",), ("x",), (" 7 ",)], "t string")
    assert [r[0] for r in df.select(numeric_text("t")).collect()] == [12.0, -1500.0, None, None, None, 7.0]
    raw = spark.createDataFrame([(bytearray(b"ok"),), (bytearray(b"\xff\xfe"),), (None,)], "b binary")
    assert [r[0] for r in raw.select(payload_text("b")).collect()] == ["ok", None, None]


def test_mistyped_text_fields_are_null(spark):
    value = b'{"license_plate": 7, "timestamp": 5, "collected_metrics": {"engine_status": true, "brake_status": "buono", "speed": 3}}'
    df = spark.createDataFrame([("fleet.telemetry.bus.termic", 0, 1, bytearray(value))], "topic string, partition int, offset long, value binary")
    row = I.parse_telemetry(df).first()
    assert (row["license_plate"], row["engine_status"], row["brake_status"], row["speed"]) == (None, None, "buono", 3.0)


def test_a_nanosecond_clock_does_not_stop_the_summary(spark, sf_small):
    readings = streams.health_readings(telemetry(spark, sf_small)).limit(200)
    off = readings.limit(1).withColumn("event_ms", F.lit(1_774_224_000_000_000_000))
    assert H.vehicle_health(readings.unionByName(off)).count() == H.vehicle_health(readings).count() + 12


def test_copies_are_dropped_within_twenty_seconds_only(spark):
    start = dt.datetime(2026, 3, 23, 8)
    rows = [(1, 5, False, 0), (2, 5, True, 20_000_500), (3, 6, False, 10_000_000), (4, 6, True, 9_000_000), (5, 7, False, 0), (6, 7, True, 20_000_000)]
    df = spark.createDataFrame([(s, m, d, start + dt.timedelta(microseconds=t)) for s, m, d, t in rows], "seq long, mid int, dup boolean, received_at timestamp")
    assert sorted(r["seq"] for r in I.drop_redeliveries(df).collect()) == [1, 2, 3, 4, 5]


def test_episodes_join_neighbouring_windows(spark):
    starts = [0, 5000, 10000, 20000, 90000, 95000]
    rows = [("AB123CD", "termic", s, s + 60000, 1.0, 0, 0, True, False, False, None, None) for s in starts]
    kinds = "license_plate string, type string, window_start long, window_end long, avg_tyre_press double, count_engine_stat long, count_brake_stat long, " \
            "alarm_tyre_press boolean, alarm_engine_stat boolean, alarm_brake_stat boolean, avg_battery_temp double, alarm_battery_temp boolean"
    found = alarm_episodes(spark.createDataFrame(rows, kinds)).select("episode_start", "episode_end", "windows").collect()
    assert sorted(map(tuple, found)) == [(0, 70000, 3), (20000, 80000, 1), (90000, 155000, 2)]


def test_stored_inputs_add_up_and_repeats_do_not(spark, sf_small, odd_dir, tmp_path):
    def total(folder):
        return streams.store_timeseries(spark, folder, f"file://{tmp_path}/tables").agg(F.sum("documents")).first()[0]

    first = total(sf_small)
    both = total(odd_dir)
    assert both > first and total(sf_small) == both


def test_storage_job_resumes(spark, sf_small, tmp_path):
    first = streams.storage_ingest_job(spark, sf_small, f"file://{tmp_path}/work").count()
    assert first > 0 and streams.storage_ingest_job(spark, sf_small, f"file://{tmp_path}/work").count() == first


def test_backfill_replaces_a_day_that_became_empty(spark, sf_small, tmp_path):
    table, day = f"file://{tmp_path}/health", dt.date(2026, 3, 29)
    readings = telemetry(spark, sf_small)
    assert streams.backfill_day(spark, readings, table, day).count() > 0
    assert streams.backfill_day(spark, readings.filter("seq < 0"), table, day).count() == 0
