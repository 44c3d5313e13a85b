"""A file-backed topic log: JSON messages per topic, written idempotently per batch.

On a cluster with Kafka the same rows go to ``write.format('kafka')``; the
file form keeps one folder per topic and one sub-folder per batch id, so a
batch replayed after a failure overwrites its own files instead of adding
copies (at-least-once delivery that readers see exactly once).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def summary_messages(summary: DataFrame, topics: list[str]) -> DataFrame:
    """Each summary once per topic, as a JSON object with null fields left out."""
    value = F.to_json(F.struct(*[F.col(c) for c in summary.columns]))
    return summary.select("license_plate", "window_start", F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"),
                          value.alias("value"))


def write_topic_batch(messages: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch of (topic, value, ...) rows under ``root/topic=<t>/batch=<id>``."""
    (messages.withColumn("batch", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "batch").parquet(root))


def store_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds a path, and the path in its terms."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder unless it exists, so that it can be read before anything is written to it."""
    fs, p = store_path(spark, path)
    fs.mkdirs(p)
    return path


def publish_once(messages: DataFrame, root: str, batch_id: int) -> None:
    """Add one batch of (topic, ...) rows to a log that another stream follows.

    A follower remembers files by name, so a batch must never be written a second
    time: it is written beside the log, moved in whole, and skipped on a replay.
    """
    spark = messages.sparkSession
    fs, target = store_path(spark, f"{make_folder(spark, root)}/batch={int(batch_id)}")
    if fs.exists(target):
        return
    unfinished = f"{root}-unfinished/{uuid.uuid4().hex}"
    messages.write.partitionBy("topic").parquet(unfinished)
    if not fs.rename(store_path(spark, unfinished)[1], target):
        raise RuntimeError(f"could not move a finished batch to {target}")


def read_topic_log(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    df = spark.read.parquet(root)
    return df if topic is None else df.filter(F.col("topic") == topic)


def kafka_write(messages: DataFrame, servers: str) -> None:
    """Send (topic, value[, headers]) rows to Kafka (needs the Kafka connector)."""
    (messages.select("topic", F.col("value").cast("binary").alias("value"), *(
        ["headers"] if "headers" in messages.columns else []))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).save())
