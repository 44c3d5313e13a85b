"""Ingestion jobs over the broker log and the device messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, delivery
from ..operators import documents as D
from ..operators import ingest as I
from ..operators.health import KEYS, SUMMARY_COLUMNS
from ..operators.windows import tasks_for
from ..session import run_folder
from ..sinks.summaries import merge_summaries
from ..sinks.timeseries import series_index
from ..sources import tables as T


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.normalize_event_time(T.telemetry(spark, data_dir))


def classify_powertrain(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.classify_powertrain(T.telemetry(spark, data_dir))


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.encode_json(T.telemetry(spark, data_dir))


def parse_telemetry(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Decode the telemetry topics once and write ``outcome=reading`` and ``outcome=reject`` below ``work``; returns the readings."""
    run = work or run_folder(spark, "parse-telemetry")
    decoded = I.decoded_records(T.broker_records(spark, data_dir))
    decoded.write.mode("overwrite").partitionBy("outcome").parquet(run)
    return spark.read.schema(decoded.schema).parquet(run).filter("outcome = 'reading'").drop("outcome", "reason", "value_text")


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_rejects(T.broker_records(spark, data_dir))


def parse_alarm_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_alarm_records(T.broker_records(spark, data_dir))


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.route_topics(T.device_messages(spark, data_dir))


def drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = I.drop_redeliveries(T.device_messages(spark, data_dir))
    return kept.select("seq", "topic", "mid", "dup", "received_at")


def route_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.route_collections(T.broker_records(spark, data_dir))


def summary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.summary_documents(T.broker_records(spark, data_dir))


def alarm_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.alarm_documents(T.alarm_events(spark, data_dir))


def record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.record_dedup(T.broker_records(spark, data_dir))


def summary_latest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the log's summaries into a stored table that keeps each window's newest revision."""
    table = table or f"{run_folder(spark, 'summary-latest')}/summaries"
    return merge_summaries(D.summary_latest(T.broker_records(spark, data_dir)), table).select(
        "license_plate", "window_start", "window_end", *[c for c in SUMMARY_COLUMNS if c not in KEYS])


def telemetry_clean_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Write the clean readings to ``work/clean`` and the unusable ones, with a reason, to ``work/quarantine``; returns the clean ones."""
    run = work or run_folder(spark, "telemetry-clean")
    raw = T.telemetry(spark, data_dir)
    cleaning.quarantined_readings(raw).write.mode("overwrite").parquet(f"{run}/quarantine")
    cleaning.clean_readings(raw).write.mode("overwrite").parquet(f"{run}/clean")
    return spark.read.parquet(f"{run}/clean")


def delivery_repair_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Write every value that one of its two topics lacks to ``work/missing_from=<topic>``, ready to be sent there."""
    run = work or run_folder(spark, "delivery-repair")
    lost = delivery.missing_deliveries(T.broker_records(spark, data_dir))
    lost.write.mode("overwrite").partitionBy("missing_from").parquet(run)
    return spark.read.schema(lost.schema).parquet(run).select("topic", "partition", "offset", "missing_from", "copies")


def store_telemetry_documents(spark: SparkSession, data_dir: str, table: str) -> None:
    """Store all readings as documents, ordered over files of bounded size so that a lookup by plate reads few of them."""
    telemetry, order = T.telemetry(spark, data_dir), ["metadata.license_plate", "timestamp"]
    docs = D.telemetry_documents(telemetry).repartitionByRange(tasks_for(telemetry), *order).sortWithinPartitions(*order)
    docs.write.mode("overwrite").options(**series_index("metadata.license_plate")).parquet(table)


def find_documents(spark: SparkSession, data_dir: str, plate: str = "AA000AA", table: str | None = None) -> DataFrame:
    """Stored telemetry documents of one plate (exact match), from ``table`` or else from one stored now."""
    if table is None:
        table = f"{run_folder(spark, 'telemetry-documents')}/telemetry"
        store_telemetry_documents(spark, data_dir, table)
    hits = D.find_documents(spark.read.parquet(table), "metadata.license_plate", plate)
    return hits.select("seq", "timestamp", F.col("metadata.license_plate").alias("license_plate"))


def find_first_document(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = D.telemetry_documents(T.telemetry(spark, data_dir))
    return D.first_documents(docs, T.vehicles(spark, data_dir))
