"""Last known position of every vehicle, kept up to date by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ingest import decode_telemetry, flatten_payload
from ..operators.quality import GPS_BOX

ORDER = ("event_ms", "broker_ts", "topic", "partition", "offset")
POSITION = ("license_plate string, event_ms long, latitude double, longitude double, type string, speed double, num_psg int, "
            "broker_ts timestamp, topic string, partition int, offset long, batch long")
SHOWN = ["license_plate", "event_ms", "latitude", "longitude", "type", "speed", "num_psg"]


def positions(records: DataFrame) -> DataFrame:
    """Positions inside the service area from telemetry records, with what orders them."""
    decoded = decode_telemetry(records).filter("reason is null")
    flat = flatten_payload(decoded, [F.col("timestamp").alias("broker_ts"), "topic", "partition", "offset"])
    inside = F.col("latitude").between(*GPS_BOX["latitude"]) & F.col("longitude").between(*GPS_BOX["longitude"])
    return flat.filter(F.col("license_plate").isNotNull() & inside).select(*SHOWN, *ORDER[1:])


def newest_positions(found: DataFrame) -> DataFrame:
    """The latest position of each plate by event time, then by broker time and place in the log."""
    rest = [c for c in found.columns if c != "license_plate"]
    latest = F.max_by(F.struct(*rest), F.struct(*ORDER)).alias("r")
    return found.groupBy("license_plate").agg(latest).select("license_plate", *(F.col("r")[c].alias(c) for c in rest))


def upsert_positions(batch: DataFrame, batch_id: int, table: str) -> None:
    """Merge a batch of records into the stored table; an older reading never replaces a newer one.

    The table has two slots that batches write in turn, so that the state before a batch
    stays whole until the next one is done, and a replayed batch starts from it again.
    """
    found = newest_positions(positions(batch))
    if batch_id:
        before = batch.sparkSession.read.schema(POSITION).parquet(f"{table}/slot={(batch_id - 1) % 2}").drop("batch", "slot")
        found = newest_positions(found.unionByName(before))
    found.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{table}/slot={batch_id % 2}")


def live_positions(spark: SparkSession, table: str) -> DataFrame:
    """The stored positions after the last finished batch."""
    slots = spark.read.schema(POSITION).parquet(table)
    last = slots.agg(F.max("batch")).first()[0]
    return slots.filter(F.col("batch") == F.lit(last).cast("long")).select(*SHOWN)
