"""Jobs that run as Structured Streaming queries over recorded inputs, and the storage jobs.

Each job reads its input table as a stream, processes everything available
(``availableNow``), writes idempotent per-batch output below a run folder
under the cluster's checkpoint directory, and returns that output read back.
"""

from __future__ import annotations

import datetime as dt
import zlib
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DISORDER_MS, LATENESS_MS
from ..operators import dashboard as DB
from ..operators import documents as D
from ..operators import health as H
from ..operators.readings import health_readings
from ..operators.replay import dashboard_frames, replayed_summaries
from ..operators.windows import tasks_for
from ..schemas import ALARM_TOPICS, DASHBOARD_TOPIC, STORAGE_TOPIC, TELEMETRY_TOPICS
from ..session import run_folder, shuffle_partitions
from ..sinks.timeseries import read_collection, write_documents
from ..sinks.topics import read_topic_log, summary_messages, write_topic_batch
from ..sources import tables as T
from ..streaming.alarms import COUNTS, count_alarms
from ..streaming.health import health_windows_stream, latest_by_batch, sliding_count_stream
from ..streaming.positions import live_positions, upsert_positions
from ..streaming.redelivery import filter_copies
from ..streaming.runner import batch_writer, run_available
from ..streaming.sources import log_topics, replay_in_order, table_stream, topic_envelopes
from ..streaming.words import word_pick_counts

ZONE = "Europe/Rome"


def read_topics(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Telemetry and alarm topics of the broker log read as one stream from the earliest position."""
    run = work or run_folder(spark, "read-topics")
    s = topic_envelopes(log_topics(spark, T.table_path(data_dir, "broker_records"), TELEMETRY_TOPICS + ALARM_TOPICS))
    run_available(s, f"{run}/checkpoint", batch_writer(f"{run}/out"), output_mode="append")
    return spark.read.parquet(f"{run}/out").drop("batch")


def stream_equals_batch(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The health stream with unbounded lateness, upserted per batch; its final state."""
    run = work or run_folder(spark, "health-unbounded")
    readings = health_readings(table_stream(spark, T.table_path(data_dir, "telemetry")))
    run_available(health_windows_stream(readings, None), f"{run}/checkpoint", batch_writer(f"{run}/out"))
    return latest_by_batch(spark.read.parquet(f"{run}/out"), ["license_plate", "window_start"]).select(
        *H.SUMMARY_COLUMNS)


def sliding_count_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Readings per plate in sliding windows, as a stream without a lateness bound."""
    run = work or run_folder(spark, "sliding-count")
    readings = health_readings(table_stream(spark, T.table_path(data_dir, "telemetry")))
    run_available(sliding_count_stream(readings), f"{run}/checkpoint", batch_writer(f"{run}/out"))
    return latest_by_batch(spark.read.parquet(f"{run}/out"), ["license_plate", "window_start"]).select(
        "license_plate", "window_start", "window_end", "count")


def streaming_word_count_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running count per word of the picked word ids, emitted in update mode."""
    run = work or run_folder(spark, "word-picks")
    picks = table_stream(spark, T.table_path(data_dir, "word_picks"))
    counts = word_pick_counts(picks, T.read_table(spark, data_dir, "vocabulary"))
    run_available(counts, f"{run}/checkpoint", batch_writer(f"{run}/out"))
    return latest_by_batch(spark.read.parquet(f"{run}/out"), ["word_id"]).select("word_id", "word", "count")


def drop_redeliveries_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The redelivery filter as a stream over the device messages."""
    run = work or run_folder(spark, "redelivery")
    msgs = table_stream(spark, T.table_path(data_dir, "device_messages"))
    columns = ["seq", "topic", "mid", "dup", "received_at"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        filter_copies(batch.select(*columns), run, batch_id,
                      lambda kept: kept.select(*columns).write.mode("overwrite").parquet(f"{run}/out/batch={batch_id}"))

    run_available(msgs, f"{run}/checkpoint", on_batch, output_mode="append")
    return spark.read.parquet(f"{run}/out").drop("batch")


def live_positions_job(spark: SparkSession, data_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Every vehicle's last known position, speed and passengers, from the telemetry topics read as a stream.

    A later call with the same folder ``work`` goes on from the saved progress.
    """
    run = work or run_folder(spark, "positions")
    records = log_topics(spark, T.table_path(data_dir, "broker_records"), TELEMETRY_TOPICS, files_per_batch)
    run_available(records, f"{run}/checkpoint", lambda batch, batch_id: upsert_positions(batch, batch_id, f"{run}/table"), output_mode="append")
    return live_positions(spark, f"{run}/table")


def running_alarm_count(spark: SparkSession, data_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """After every alarm message, the vehicle's number of alarms so far, from the alarm table read as a stream.

    ``work`` keeps the totals; a later call with the same folder counts on from them.
    """
    run = work or run_folder(spark, "alarm-count")
    alarms = table_stream(spark, T.table_path(data_dir, "alarm_events"), files_per_batch)
    run_available(alarms, f"{run}/checkpoint", lambda batch, batch_id: count_alarms(batch, batch_id, run), output_mode="append")
    return spark.read.schema(COUNTS).parquet(f"{run}/counts").drop("batch")


def health_firings(spark: SparkSession, data_dir: str, parts: int = 8) -> DataFrame:
    """Every emission of the revising health stream, telemetry replayed in arrival order.

    The recorded telemetry is landed as ``parts`` ranges in seq order and
    streamed one range per micro-batch; with a watermark of 15 s disorder plus
    90 s lateness, each batch emits the windows it opened or corrected. Rows
    carry the batch id, and ``provisional`` marks windows the watermark had
    not yet closed when emitted. The number of tasks and state partitions follows
    the size of a batch.
    """
    run = run_folder(spark, "health-firings")
    telemetry = T.telemetry(spark, data_dir)
    files, tasks = replay_in_order(telemetry, "seq", f"{run}/input", parts), tasks_for(telemetry, parts)
    readings = health_readings(table_stream(spark, f"{run}/input", max_files_per_trigger=files)).repartition(tasks)
    allowed = DISORDER_MS + LATENESS_MS

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_writer(f"{run}/out")(batch, batch_id)

    with shuffle_partitions(spark, tasks):
        run_available(health_windows_stream(readings, allowed), f"{run}/checkpoint", write)
    fired = spark.read.parquet(f"{run}/out")
    return fired.select(F.col("batch").alias("batch_id"), *H.SUMMARY_COLUMNS)


def write_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every health summary sent to the dashboard and storage topics from one computation."""
    run = run_folder(spark, "topics")
    summary = H.vehicle_health(health_readings(T.telemetry(spark, data_dir)))
    write_topic_batch(summary_messages(summary, [DASHBOARD_TOPIC, STORAGE_TOPIC]), f"{run}/log", 0)
    return read_topic_log(spark, f"{run}/log").select("license_plate", "window_start", "topic", "value")


def _local_day_bounds_ms(day: dt.date, zone: str) -> tuple[int, int]:
    z = ZoneInfo(zone)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=z)
    nxt = day + dt.timedelta(days=1)
    end = dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=z)
    return int(start.timestamp() * 1000), int(end.timestamp() * 1000)


def backfill_day(spark: SparkSession, telemetry: DataFrame, table: str, day: dt.date, zone: str = ZONE) -> DataFrame:
    """Recompute the health windows starting on one local day and overwrite only that day's partition.

    Only readings that can fall in those windows are read: the filter on
    the raw time (seconds or milliseconds) reaches the Parquet scan as a
    range predicate, then the exact rule applies on event time.
    """
    lo, hi = _local_day_bounds_ms(day, zone)
    hi_reading = hi + 60_000
    ts = F.col("timestamp")
    raw = ((ts >= (lo - 1000) / 1000.0) & (ts < (hi_reading + 1000) / 1000.0)) | ((ts >= lo - 1) & (ts < hi_reading + 1))
    r = health_readings(telemetry.filter(raw))
    r = r.filter((F.col("event_ms") >= lo) & (F.col("event_ms") < hi_reading))
    summary = H.vehicle_health(r).filter((F.col("window_start") >= lo) & (F.col("window_start") < hi))
    folder = f"{table}/day={day.isoformat()}"        # written whole, so that a day without windows replaces its old rows too
    summary.select(*H.SUMMARY_COLUMNS).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select(*H.SUMMARY_COLUMNS)


def health_backfill(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2026, 3, 29),
                    table: str | None = None) -> DataFrame:
    """Replace one local day (default the daylight-saving change, 2026-03-29) of the stored summary table."""
    table = table or f"{run_folder(spark, 'summary-table')}/health"
    return backfill_day(spark, T.telemetry(spark, data_dir), table, day)


def storage_ingest_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Consume the storage topics as a stream and append each record to its collection's table.

    ``work`` holds the stream's progress and the tables; a later call with the same
    folder stores only what arrived since. Records that are not JSON objects go to
    ``work/rejects`` with a reason. Returns one row per stored document.
    """
    run = work or run_folder(spark, "storage-ingest")
    log = table_stream(spark, T.table_path(data_dir, "broker_records")).filter(D.storage_topic_filter())

    def store(batch: DataFrame, batch_id: int) -> None:
        write_documents(D.stored_documents(batch), f"{run}/tables", batch_id)
        batch_writer(f"{run}/rejects")(D.rejected_records(batch), batch_id)

    run_available(log, f"{run}/checkpoint", store, output_mode="append")
    columns = ["topic", "partition", "offset", "collection", "kind", F.col("timestamp").alias("ts"), F.col("metadata.series").alias("series")]
    schema = D.stored_documents(T.broker_records(spark, data_dir)).schema      # a folder may still be without files
    tables = [spark.read.schema(schema).parquet(f"{run}/{folder}").select(*columns) for folder in ("tables", "tables/_rejects")]
    return tables[0].unionByName(tables[1])


def store_timeseries(spark: SparkSession, data_dir: str, root: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Write every stored document to its collection's table, then count documents per collection and day.

    Storing an input again under its ``batch_id`` replaces what it stored before;
    other inputs add up. The id follows from the input's path unless given.
    """
    root = root or f"{run_folder(spark, 'timeseries')}/tables"
    source = T.table_path(data_dir, "broker_records")
    write_documents(D.stored_documents(T.broker_records(spark, data_dir)), root, zlib.crc32(source.encode()) if batch_id is None else batch_id)
    stored = read_collection(spark, root)
    return stored.groupBy("collection", F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("documents"))


def live_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard frame: every vehicle's newest summary of the latest completed window."""
    return DB.live_dashboard(D.parse_summaries(T.broker_records(spark, data_dir), DASHBOARD_TOPIC))


def dashboard_refresh(spark: SparkSession, data_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """What the live dashboard showed for each completed window, and when.

    The summary topic is read as a stream from the earliest position and landed in
    ``work/summaries``; a later call with the same folder adds what arrived since. However
    the stream is cut into batches, the frames are the same.
    """
    run = work or run_folder(spark, "dashboard")
    topic = table_stream(spark, T.table_path(data_dir, "summary_replay"), files_per_batch)

    def land(batch: DataFrame, batch_id: int) -> None:
        replayed_summaries(batch).write.mode("overwrite").parquet(f"{run}/summaries/batch={batch_id}")

    run_available(topic, f"{run}/checkpoint", land, output_mode="append")
    schema = replayed_summaries(T.read_table(spark, data_dir, "summary_replay")).schema
    return dashboard_frames(spark.read.schema(schema).parquet(f"{run}/summaries"))
