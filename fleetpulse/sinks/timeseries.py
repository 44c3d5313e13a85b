"""Time-series tables: one table per collection, partitioned by date, idempotent per batch.

A document has a time field (``timestamp``), a series key under
``metadata`` and its body. Each collection is its own folder below the
root, created on first write; inside, files are laid out by UTC date and
batch id and sorted by series and time, so range scans by time prune
partitions and row groups. A batch that is written again (a replay after a
restart) replaces its own files and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_day


def series_index(column: str) -> dict[str, str]:
    """Write options for a Bloom filter on a key, by which lookups skip row groups where its dictionary doesn't settle it."""
    return {f"parquet.bloom.filter.enabled#{column}": "true"}


def write_documents(docs: DataFrame, root: str, batch_id: int) -> None:
    """Append a batch of documents (columns collection, timestamp, metadata, body, ...) to their tables.

    Documents without a usable time go to ``root/_rejects`` with a reason.
    """
    good = docs.filter(F.col("timestamp").isNotNull())
    bad = docs.filter(F.col("timestamp").isNull()).withColumn("reason", F.lit("no_document_time"))
    out = (good.withColumn("date", utc_day(F.unix_millis("timestamp")))
           .withColumn("batch", F.lit(int(batch_id)).cast("long"))
           .hint("rebalance", "collection", "date")      # splits a day that outgrows one task
           .sortWithinPartitions("collection", "date", F.col("metadata.series"), "timestamp"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**series_index("metadata.series"))
     .partitionBy("collection", "date", "batch").parquet(root))
    (bad.withColumn("batch", F.lit(int(batch_id)).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{root}/_rejects"))


def read_collection(spark: SparkSession, root: str, collection: str | None = None) -> DataFrame:
    df = spark.read.option("basePath", root).parquet(f"{root}/collection=*")
    return df if collection is None else df.filter(F.col("collection") == collection)
