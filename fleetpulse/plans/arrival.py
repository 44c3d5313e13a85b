"""Lateness-aware health jobs, run as streams, and audits of the watermark.

Every stream takes a folder ``work`` for its progress and its outputs; a later call
with the same folder goes on where the last one stopped. Without one, a fresh folder
below the shared checkpoint folder is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DISORDER_MS, LATENESS_MS, PROFILE_DISORDER_MS
from ..functions.json import is_json_object, payload_text
from ..operators import arrival as A
from ..operators import health as H
from ..operators.ingest import payload_readings
from ..operators.ordered import HOUR_MS, SEQ_BUCKET
from ..operators.readings import health_readings
from ..schemas import DASHBOARD_TOPIC, PROCESSING_DATA_TOPICS, STORAGE_TOPIC
from ..session import run_folder
from ..sinks.topics import make_folder, summary_messages, write_topic_batch
from ..sources import tables as T
from ..streaming.arrival import ArrivalWindows, add_readings, feed_changes
from ..streaming.bridge import BRIDGED, bridge_batches
from ..streaming.health import latest_by_batch
from ..streaming.runner import batch_writer, run_available
from ..streaming.sources import log_topics, table_stream

FEED = "license_plate string, window_start long, window_end long, active boolean, alarm_kind string, batch int"
SUMMARY = ("license_plate string, type string, window_start long, window_end long, avg_tyre_press double, count_engine_stat long, "
           "count_brake_stat long, alarm_tyre_press boolean, alarm_engine_stat boolean, alarm_brake_stat boolean, "
           "avg_battery_temp double, alarm_battery_temp boolean, provisional boolean, batch int")


def _health_job(allowed_ms: int, order: tuple[str, ...] = ("seq",), bucket: str = "seq", width: int = SEQ_BUCKET) -> ArrivalWindows:
    return ArrivalWindows(lambda r: H.health_sums(r, min_end=A.GATE), lambda p, keep: H.finish_summary(H.with_type(p), keep=keep),
                          allowed_ms, order, bucket, width)


def _telemetry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_readings(table_stream(spark, T.table_path(data_dir, "telemetry")))


def _write_revisions(windows: DataFrame, batch_id: int, work: str) -> None:
    """Store the batch's changed windows and what they change in the four alarm feeds."""
    revised = windows.filter("revised").select(*H.SUMMARY_COLUMNS, "provisional")
    revised.write.mode("overwrite").parquet(f"{work}/summaries/batch={batch_id}")
    feeds = feed_changes(windows, {kind: F.col(flag) for kind, flag in H.ALARM_KINDS})
    batch_writer(f"{work}/feeds", ("alarm_kind",))(feeds, batch_id)


def _latest_summaries(spark: SparkSession, work: str) -> DataFrame:
    """The last revision of every window."""
    revisions = spark.read.schema(SUMMARY).parquet(make_folder(spark, f"{work}/summaries"))
    return latest_by_batch(revisions, ["license_plate", "window_start"]).select(*H.SUMMARY_COLUMNS)


def health_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Windows fire once, 15 s of disorder after their end; later readings are dropped.

    ``work/final`` receives each window when it closes. The result adds the windows
    still open at the end of the input, which a later call may complete.
    """
    run = work or run_folder(spark, "health-stream")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        windows = add_readings(batch, batch_id, run, _health_job(DISORDER_MS)).drop("revised", "known")
        for folder, part in (("final", ~F.col("provisional")), ("open", F.col("provisional"))):
            windows.filter(part).drop("provisional").write.mode("overwrite").parquet(f"{run}/{folder}/batch={batch_id}")

    run_available(_telemetry_stream(spark, data_dir), f"{run}/checkpoint", on_batch, output_mode="append")
    final, still_open = (spark.read.schema(SUMMARY).parquet(make_folder(spark, f"{run}/{folder}")) for folder in ("final", "open"))
    last = still_open.join(F.broadcast(_last_batch(spark, run)), "batch", "left_semi")
    return final.unionByName(last).select(*H.SUMMARY_COLUMNS)


def _last_batch(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema("newest long, batch int").parquet(make_folder(spark, f"{work}/newest")).agg(F.max("batch").alias("batch"))


def _revise(spark: SparkSession, data_dir: str, run: str) -> None:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_revisions(add_readings(batch, batch_id, run, _health_job(DISORDER_MS + LATENESS_MS)), batch_id, run)

    run_available(_telemetry_stream(spark, data_dir), f"{run}/checkpoint", on_batch, output_mode="append")


def health_revisions(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Final window versions when late readings may revise a window for 90 s after it fires.

    ``work/summaries`` holds every revision by batch; ``provisional`` marks those of
    windows that were still open. The result is each window's last revision.
    """
    run = work or run_folder(spark, "health-revisions")
    _revise(spark, data_dir, run)
    return _latest_summaries(spark, run)


def alarm_feeds_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Final alarm feeds of the revising health stream; ``work/feeds`` has one folder per alarm kind."""
    run = work or run_folder(spark, "alarm-feeds")
    _revise(spark, data_dir, run)
    feeds = spark.read.schema(FEED).parquet(make_folder(spark, f"{run}/feeds"))
    return latest_by_batch(feeds, ["license_plate", "window_start", "alarm_kind"]).filter("active").select(
        "license_plate", "window_start", "alarm_kind")


def _telemetry_with_m(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_prior_max(health_readings(T.telemetry(spark, data_dir)), ["seq"], "seq", SEQ_BUCKET)


def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: the watermark it met and how many of its windows were on time, late or dropped."""
    return A.watermark_audit(_telemetry_with_m(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plate and UTC day: readings on time, late but still counted, or too late to count."""
    return A.late_arrivals_report(watermark_audit(spark, data_dir))


def health_profile_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """10 s / 1 s profile with a 10 s watermark; ``work/feeds`` has one folder for each of the five alerts."""
    run = work or run_folder(spark, "health-profile")
    job = ArrivalWindows(lambda r: H.profile_sums(r, min_end=A.GATE), H.finish_profile, PROFILE_DISORDER_MS, ("seq",), "seq", SEQ_BUCKET)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        windows = add_readings(batch, batch_id, run, job).withColumn("alert_kinds", H.profile_alert_kinds())
        windows.filter("revised").drop("revised", "known").write.mode("overwrite").parquet(f"{run}/profiles/batch={batch_id}")
        feeds = feed_changes(windows, {kind: F.array_contains("alert_kinds", kind) for kind in H.PROFILE_ALERTS})
        batch_writer(f"{run}/feeds", ("alarm_kind",))(feeds, batch_id)

    run_available(_telemetry_stream(spark, data_dir), f"{run}/checkpoint", on_batch, output_mode="append")
    return latest_by_batch(spark.read.parquet(f"{run}/profiles"), ["license_plate", "window_start"]).select(*H.PROFILE_COLUMNS, "alert_kinds")


def _health_from_payloads(run: str, keys: list, job: ArrivalWindows) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function from JSON payloads to summaries, alarm feeds, two topics and rejects, all below ``run``."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        texts = batch.withColumn("value_text", payload_text("value"))
        valid = is_json_object("value_text")
        (texts.filter(~valid).withColumn("reason", F.lit("invalid_json")).drop("value_text", "batch")
         .write.mode("overwrite").parquet(f"{run}/rejects/batch={batch_id}"))
        readings = texts.filter(valid).select(*payload_readings(F.col("value_text"), keys))
        windows = add_readings(readings, batch_id, run, job)
        _write_revisions(windows, batch_id, run)
        summary = windows.filter("revised").select(*H.SUMMARY_COLUMNS)
        write_topic_batch(summary_messages(summary, [DASHBOARD_TOPIC, STORAGE_TOPIC]), f"{run}/topics", batch_id)
    return on_batch


def edge_health_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Health windows of the three processing topics, published as JSON to the dashboard and storage topics.

    Below ``work``: ``topics`` (the published messages), ``feeds`` (one folder per alarm
    kind), ``rejects`` (payloads that are not JSON objects) and ``summaries`` (all
    revisions). The result is each window's last revision.
    """
    run = work or run_folder(spark, "edge-health")
    records = log_topics(spark, T.table_path(data_dir, "broker_records"), PROCESSING_DATA_TOPICS)
    keys = [F.col("timestamp").alias("broker_ts"), "topic", "partition", "offset",
            F.unix_micros("timestamp").alias("arrival_us"), F.col("offset").alias("seq")]
    job = _health_job(DISORDER_MS + LATENESS_MS, ("broker_ts", "topic", "partition", "offset"), "arrival_us", HOUR_MS * 1000)
    run_available(records, f"{run}/checkpoint", _health_from_payloads(run, keys, job), output_mode="append")
    return _latest_summaries(spark, run)


def bridge_ingest_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Broker records the bridge writes: plain topic, processing copy for telemetry, JSON header.

    Below ``work``: ``log`` (the topics) and ``rejects`` (messages that are not JSON).
    """
    run = work or run_folder(spark, "bridge")
    messages = table_stream(spark, T.table_path(data_dir, "device_messages"))
    run_available(messages, f"{run}/checkpoint", bridge_batches(run), output_mode="append")
    return spark.read.schema(BRIDGED).parquet(make_folder(spark, f"{run}/log")).select("seq", "topic", "value", "header_value")


def device_health_end_to_end(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Device messages through the bridge's topics into final health windows, as two streams that restart on their own."""
    run = work or run_folder(spark, "device-health")
    bridge_ingest_job(spark, data_dir, f"{run}/bridge")
    records = table_stream(spark, f"{run}/bridge/log", schema=BRIDGED).filter(F.col("topic").isin(PROCESSING_DATA_TOPICS))
    on_batch = _health_from_payloads(f"{run}/health", ["seq"], _health_job(DISORDER_MS + LATENESS_MS))
    run_available(records, f"{run}/health/checkpoint", on_batch, output_mode="append")
    return _latest_summaries(spark, f"{run}/health")
