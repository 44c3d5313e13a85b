"""Arrival streams: the same rows as for the whole input at once when they stop and go on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from fleetpulse.config import DISORDER_MS, LATENESS_MS, PROFILE_DISORDER_MS
from fleetpulse.functions.json import is_json, is_json_object, payload_text
from fleetpulse.operators import arrival as A
from fleetpulse.operators import health as H
from fleetpulse.operators.ingest import drop_redeliveries, payload_readings, routed_topics
from fleetpulse.operators.ordered import HOUR_MS, SEQ_BUCKET
from fleetpulse.operators.readings import health_readings
from fleetpulse.plans import arrival
from fleetpulse.schemas import DEVICE_TOPICS, PROCESSING_DATA_TOPICS
from fleetpulse.sources import tables as T

ORDER = {"telemetry": "seq", "device_messages": "seq", "broker_records": "timestamp"}


def _gated(readings, allowed):
    return A.gated_health(A.with_prior_max(readings, ["seq"], "seq", SEQ_BUCKET), allowed)


def _telemetry(spark, folder):
    return health_readings(T.telemetry(spark, folder))


def _profile(spark, folder):
    return A.gated_profile(A.with_prior_max(_telemetry(spark, folder), ["seq"], "seq", SEQ_BUCKET), PROFILE_DISORDER_MS)


def _feeds(spark, folder):
    return H.alarm_feeds(_gated(_telemetry(spark, folder), DISORDER_MS + LATENESS_MS)).select("license_plate", "window_start", "alarm_kind")


def _edge(spark, folder):
    log = T.broker_records(spark, folder).filter(F.col("topic").isin(PROCESSING_DATA_TOPICS)).withColumn("text", payload_text("value"))
    keys = [F.col("timestamp").alias("broker_ts"), "topic", "partition", "offset", F.unix_micros("timestamp").alias("us"), F.col("offset").alias("seq")]
    readings = log.filter(is_json_object("text")).select(*payload_readings(F.col("text"), keys))
    return A.gated_health(A.with_prior_max(readings, ["broker_ts", "topic", "partition", "offset"], "us", HOUR_MS * 1000), DISORDER_MS + LATENESS_MS)


def _bridged(spark, folder):
    taken = T.device_messages(spark, folder).filter(F.col("topic").isin(DEVICE_TOPICS))
    return drop_redeliveries(taken.filter(is_json(payload_text("payload")))).select(
        "seq", F.explode(routed_topics("topic")).alias("topic"), F.col("payload").alias("value"), F.lit("JSON").alias("header_value"))


def _device_health(spark, folder):
    texts = _bridged(spark, folder).filter(F.col("topic").isin(PROCESSING_DATA_TOPICS)).withColumn("text", payload_text("value"))
    return _gated(texts.filter(is_json_object("text")).select(*payload_readings(F.col("text"), ["seq"])), DISORDER_MS + LATENESS_MS)


JOBS = {
    "health_stream": ("telemetry", lambda s, d: _gated(_telemetry(s, d), DISORDER_MS)),
    "health_revisions": ("telemetry", lambda s, d: _gated(_telemetry(s, d), DISORDER_MS + LATENESS_MS)),
    "alarm_feeds_stream": ("telemetry", _feeds),
    "health_profile_job": ("telemetry", _profile),
    "edge_health_job": ("broker_records", _edge),
    "bridge_ingest_job": ("device_messages", _bridged),
    "device_health_end_to_end": ("device_messages", _device_health),
}


@pytest.mark.parametrize("name", JOBS)
def test_a_stop_changes_nothing(spark, sf_small, tmp_path, name):
    table, batch_form = JOBS[name]
    job = getattr(arrival, name)
    rows = spark.read.parquet(f"{sf_small}/{table}.parquet").withColumn("_at", F.col(ORDER[table]).cast("double"))
    cuts = [None, *rows.approxQuantile("_at", [0.5], 0.0), None]
    for low, high in zip(cuts, cuts[1:]):
        part = rows if low is None else rows.filter(F.col("_at") > low)
        part = part if high is None else part.filter(F.col("_at") <= high)
        part.drop("_at").write.mode("append").parquet(f"{tmp_path}/data/{table}.parquet")
        resumed = job(spark, f"{tmp_path}/data", f"file://{tmp_path}/work")
    want = batch_form(spark, sf_small)
    expected = sorted(spark_rows(want, want.columns), key=repr)
    assert expected and sorted(spark_rows(resumed, want.columns), key=repr) == expected


def test_edge_job_keeps_its_outputs(spark, sf_small, tmp_path):
    work = f"file://{tmp_path}/work"
    summary = arrival.edge_health_job(spark, sf_small, work)
    topics = {r["topic"]: r["count"] for r in spark.read.parquet(f"{work}/topics").groupBy("topic").count().collect()}
    assert len(topics) == 2 and set(topics.values()) == {summary.count()}
    records = T.broker_records(spark, sf_small).filter(F.col("topic").isin(PROCESSING_DATA_TOPICS))
    assert spark.read.parquet(f"{work}/rejects").count() == records.filter(~is_json_object(payload_text("value"))).count()
    flags = sum(summary.filter(flag).count() for _, flag in H.ALARM_KINDS)
    assert spark.read.schema(arrival.FEED).parquet(f"{work}/feeds").filter("active").count() == flags
