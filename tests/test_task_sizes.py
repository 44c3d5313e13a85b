"""The rows of a task stay bounded however many there are, and results don't depend on it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import health, windows
from fleetpulse.operators.readings import health_readings
from fleetpulse.plans import health as plans
from fleetpulse.plans import ingest, streams
from fleetpulse.sources import tables as T


@pytest.fixture
def few_rows(monkeypatch, spark):
    """Tasks of few rows, so that a small table needs more of them than Spark's default."""
    monkeypatch.setattr(windows, "TASK_ROWS", 100)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _used(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_windows_spread_over_more_tasks(spark, sf_small, few_rows):
    telemetry = T.telemetry(spark, sf_small)
    assert _used(health.vehicle_health_profile(health_readings(telemetry))) > few_rows
    assert _used(health.vehicle_health(health_readings(telemetry))) > few_rows


def test_windows_over_a_full_hour_are_whole(spark):
    hour = 1_774_224_000_000
    times = [hour - 1, hour, hour + 54_999, hour + 55_000, None]
    readings = spark.createDataFrame([("A", t) for t in times], "license_plate string, event_ms long")
    found = {r["window_start"]: r["count"] for r in health.sliding_count(readings, "license_plate", "event_ms", health.HEALTH_WINDOW).collect()}
    starts = {t - t % 5000 - 5000 * k for t in times[:-1] for k in range(12)}
    assert found == {s: sum(s <= t < s + 60_000 for t in times[:-1]) for s in starts} | {None: 12}


def test_profile_alerts_spread_over_more_tasks(spark, sf_small, few_rows):
    assert _used(plans.profile_alerts(spark, sf_small)) > few_rows


def test_topics_are_written_by_more_tasks(spark, sf_small, few_rows):
    files = [f for f in streams.write_topics(spark, sf_small).inputFiles() if "topic=fleet.processing.bus.storage" in f]
    assert len(files) > few_rows


def test_stored_documents_are_in_order_over_many_files(spark, sf_small, few_rows, tmp_path):
    ingest.store_telemetry_documents(spark, sf_small, str(tmp_path / "docs"))
    files = [f for f in os.listdir(tmp_path / "docs") if f.endswith(".parquet")]
    assert len(files) > few_rows


def test_state_of_the_firing_stream_follows_the_batch_size(spark, sf_small, few_rows, monkeypatch, tmp_path):
    T.telemetry(spark, sf_small).limit(400).write.parquet(str(tmp_path / "telemetry.parquet"))
    monkeypatch.setattr(windows, "TASK_ROWS", 5)
    seen, run = [], streams.run_available

    def watched(*args, **kwargs):
        seen.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        run(*args, **kwargs)

    monkeypatch.setattr(streams, "run_available", watched)
    assert streams.health_firings(spark, str(tmp_path)).count() > 0
    assert seen == [10] and int(spark.conf.get("spark.sql.shuffle.partitions")) == few_rows


@pytest.fixture
def rows_fit(monkeypatch, spark, sf_small):
    """Spark's default number of tasks suffices for the readings, but not for their windows."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(windows, "TASK_ROWS", -(-T.telemetry(spark, sf_small).count() // tasks))
    return tasks


def test_tasks_of_topics_follow_the_windows(spark, sf_small, rows_fit):
    files = [f for f in streams.write_topics(spark, sf_small).inputFiles() if "topic=fleet.processing.bus.storage" in f]
    assert len(files) > rows_fit


def test_tasks_of_profile_alerts_follow_the_windows(spark, sf_small, rows_fit):
    assert _used(plans.profile_alerts(spark, sf_small)) > rows_fit


def test_one_file_is_sent_to_many_tasks_by_several(spark, sf_small, few_rows, monkeypatch):
    monkeypatch.setattr(windows, "DIRECT_TASKS", 7)
    alerts = plans.profile_alerts(spark, sf_small)
    spark.sparkContext.setJobGroup("alerts", "profile alerts of one file")
    _used(alerts)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("alerts") for s in status.getJobInfo(job).stageIds}
    assert 7 in {info.numTasks for info in map(status.getStageInfo, stages) if info}
