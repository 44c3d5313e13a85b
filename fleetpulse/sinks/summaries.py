"""The stored summary table: one row per plate and window, its newest revision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.documents import latest_revisions
from .topics import make_folder

DAY_MS = 86_400_000


def merge_summaries(revisions: DataFrame, table: str) -> DataFrame:
    """Upsert revisions by plate and window, and return the table.

    The table is partitioned by the day a window starts on, and only the days that the
    revisions touch are written again. A revision counts by its position in the log, so
    merging one twice, or an older one later, changes nothing. One merge may run at a time.
    """
    spark = revisions.sparkSession
    changed = revisions.withColumn("epoch_day", F.floor(F.col("window_start") / DAY_MS))
    stored = spark.read.schema(changed.schema).parquet(make_folder(spark, table))
    same_days = stored.join(changed.select("epoch_day").distinct(), "epoch_day", "left_semi")
    merged = latest_revisions(changed.unionByName(same_days), ["license_plate", "window_start"])
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch_day").parquet(table))
    return spark.read.schema(changed.schema).parquet(table)
