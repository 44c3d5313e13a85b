"""Streaming sources: tables and the broker log as unbounded inputs.

On a cluster the broker log is a Kafka topic set (``kafka_topics``); where
it has been landed as Parquet files, the same columns come from a file
stream (``log_topics``). Both resume from the positions committed in the
query's checkpoint and otherwise start from the earliest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.json import payload_text
from ..sinks.topics import store_path

FILE_ROWS = 1_000_000
FILES_PER_BATCH = 1000      # bounds the first batch over a long history


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = store_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 schema: StructType | str | None = None) -> DataFrame:
    """A Parquet folder (or single file) read as a stream; without a schema, that of its current contents."""
    r = spark.readStream.schema(schema or spark.read.parquet(path).schema).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)


def log_topics(spark: SparkSession, path: str, topics: list[str],
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of some topics from a landed broker log, in the broker's column layout."""
    s = table_stream(spark, path, max_files_per_trigger)
    return s.filter(F.col("topic").isin(topics))


def kafka_topics(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest") -> DataFrame:
    """Records of some topics straight from Kafka (needs the Kafka connector on the cluster)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting)
            .option("includeHeaders", "true")
            .load())


def topic_envelopes(records: DataFrame) -> DataFrame:
    """Position, broker time, value text and header keys of each record."""
    return records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
        payload_text("value").alias("value_text"),
        F.coalesce(F.transform("headers", lambda h: h["key"]), F.array().cast("array<string>")).alias("header_keys"))


def replay_in_order(df: DataFrame, order: str, path: str, parts: int, file_rows: int = FILE_ROWS) -> int:
    """Land a recorded table as ``parts`` ranges in arrival order, so a file stream replays it in order.

    Each range of ``order`` is written by its own job, one after the other,
    so file modification times follow arrival order. All ranges have the same
    number of files, about one for every ``file_rows`` rows. It is returned: a
    stream that takes that many files per trigger reads one range per batch.
    """
    bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count("*").alias("n")).first()
    if bounds["lo"] is None:
        df.limit(0).write.parquet(f"{path}/part=0")
        return 1
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    step = max(1, -(-(hi - lo + 1) // parts))
    files = -(-bounds["n"] // (parts * file_rows))
    for i, start in enumerate(range(lo, hi + 1, step)):
        chunk = df.filter((F.col(order) >= start) & (F.col(order) < start + step))
        folder = f"{path}/part={i:05d}"
        chunk.repartition(files).write.parquet(folder)
        for _ in range(files - len(df.sparkSession.read.parquet(folder).inputFiles())):     # tasks without rows leave no file
            chunk.limit(0).write.mode("append").parquet(folder)
    return files
