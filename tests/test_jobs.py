"""Laws of the jobs: round trips, idempotent replays, restarts and formatting."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

import brute
from compare import spark_rows
from fleetpulse.config import HealthThresholds
from fleetpulse.operators import dashboard as DB
from fleetpulse.operators import health as H
from fleetpulse.operators import ingest as I
from fleetpulse.operators.readings import health_readings
from fleetpulse.plans import health, ingest, streams
from fleetpulse.session import run_folder
from fleetpulse.streaming.health import health_windows_stream, latest_by_batch
from fleetpulse.streaming.runner import batch_writer, run_available
from fleetpulse.streaming.sources import replay_in_order, table_stream

# Code points with the Unicode White_Space property.
WHITE_SPACE = ("\u0009\u000a\u000b\u000c\u000d \u0085       "
               "          　")


def test_thresholds_are_validated():
    HealthThresholds()
    for bad in [dict(tyre=1.0), dict(tyre=4.5), dict(battery=55.0), dict(battery=5), dict(engine=0),
                dict(brake=-1), dict(engine=2.5), dict(brake=True)]:
        with pytest.raises(ValueError):
            HealthThresholds(**bad)


def test_encode_json_round_trip(spark, odd_dir):
    t = spark.read.parquet(f"{odd_dir}/telemetry.parquet")
    back = I.decode_json_readings(I.encode_json(t))
    cols = ["seq", "license_plate", "timestamp", "collected_metrics"]
    assert sorted(spark_rows(back, cols), key=repr) == sorted(spark_rows(t, cols), key=repr)


def test_redelivery_stream_equals_batch(spark, odd_dir):
    a = sorted(r.seq for r in streams.drop_redeliveries_stream(spark, odd_dir).collect())
    b = sorted(r.seq for r in ingest.drop_redeliveries(spark, odd_dir).collect())
    assert a == b


def test_health_stream_restart_gives_batch_result(spark, sf_small):
    run = run_folder(spark, "restart-test")
    t = spark.read.parquet(f"{sf_small}/telemetry.parquet")
    mid = t.agg(F.expr("percentile_disc(0.5) within group (order by seq)")).first()[0]
    t.filter(F.col("seq") <= mid).coalesce(1).write.mode("append").parquet(f"{run}/in")
    out, ck = f"{run}/out", f"{run}/ck"

    def go():
        r = health_readings(table_stream(spark, f"{run}/in", max_files_per_trigger=1))
        run_available(health_windows_stream(r, None), ck, batch_writer(out))

    go()  # first half only
    t.filter(F.col("seq") > mid).coalesce(1).write.mode("append").parquet(f"{run}/in")
    go()  # restart from saved progress with the rest of the input
    final = latest_by_batch(spark.read.parquet(out), ["license_plate", "window_start"]).select(*H.SUMMARY_COLUMNS)
    want = H.vehicle_health(health_readings(t))
    assert sorted(spark_rows(final, H.SUMMARY_COLUMNS), key=repr) == sorted(spark_rows(want, H.SUMMARY_COLUMNS), key=repr)


def test_backfill_replaces_only_its_day(spark, sf_small):
    table = f"{run_folder(spark, 'backfill-test')}/health"
    t = spark.read.parquet(f"{sf_small}/telemetry.parquet")
    from fleetpulse.functions.time import local_day
    full = H.vehicle_health(health_readings(t)).withColumn("day", local_day("window_start", "Europe/Rome"))
    full.write.partitionBy("day").parquet(table)
    before = spark.read.parquet(table).filter("day <> date'2026-03-29'").count()
    got = streams.backfill_day(spark, t, table, dt.date(2026, 3, 29))
    want = full.filter("day = date'2026-03-29'").drop("day")
    assert sorted(spark_rows(got, H.SUMMARY_COLUMNS), key=repr) == sorted(spark_rows(want, H.SUMMARY_COLUMNS), key=repr)
    assert spark.read.parquet(table).filter("day <> date'2026-03-29'").count() == before


def test_dashboard_times_follow_daylight_saving(spark):
    # Made-up summary rows on both sides of the 2026-03-29 clock change in Rome.
    before = int(dt.datetime(2026, 3, 29, 0, 59, 59, tzinfo=dt.timezone.utc).timestamp() * 1000)
    after = int(dt.datetime(2026, 3, 29, 1, 0, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame(
        [(0, 1, "AB123CD", before, after, 3.0, 1, 2, False, True, False, None, None),
         (0, 2, "AB123CD", None, after, 3.0, 1, 2, False, True, False, 40.25, True)],
        "partition int, offset long, license_plate string, window_start long, window_end long, avg_tyre_press double, "
        "count_engine_stat long, count_brake_stat long, alarm_tyre_press boolean, alarm_engine_stat boolean, "
        "alarm_brake_stat boolean, avg_battery_temp double, alarm_battery_temp boolean")
    rows = {r.offset: r for r in DB.dashboard_rows(df).collect()}
    r = rows[1]
    assert r.window_start == "2026-03-29 01:59:59+01:00" and r.window_end == "2026-03-29 03:00:00+02:00"
    assert r.tyre_pressure == "3.0 bar" and r.engine_alarm == "!!! ALLARME !!!" and r.tyre_alarm == "Falso"
    assert r.battery_temp == "" and r.battery_alarm == ""
    assert all(v == "" for k, v in rows[2].asDict().items() if k not in ("partition", "offset"))


def test_replayed_ranges_have_equally_many_files(spark, tmp_path):
    rows = spark.range(1000).filter("id < 240 or id >= 990")       # two of four ranges are empty
    files = replay_in_order(rows, "id", f"{tmp_path}/in", 4, file_rows=25)
    ranges = [spark.read.parquet(f"{tmp_path}/in/part={i:05d}") for i in range(4)]
    assert files == 3 and [len(r.inputFiles()) for r in ranges] == [3] * 4
    assert [r.count() for r in ranges] == [240, 0, 0, 10]
