"""Running number of alarms of every vehicle, kept by a stream that can stop and go on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.reporting import running_alarm_count

TOTALS = "license_plate string, alarms long, last_seq long"
COUNTS = "seq long, license_plate string, type string, running_alarms long"


def count_alarms(batch: DataFrame, batch_id: int, work: str) -> None:
    """Number the alarm messages of a batch on from the totals that the batch before left.

    Batches must follow arrival order; a message that was counted before is skipped. The
    totals have two slots that batches write in turn, so a replayed batch starts from
    the same totals again and replaces its own output.
    """
    totals = batch.sparkSession.read.schema(TOTALS).parquet(f"{work}/totals/slot={(batch_id - 1) % 2}") if batch_id else (
        batch.sparkSession.createDataFrame([], TOTALS))
    newest = totals.agg(F.max("last_seq")).first()[0]
    fresh = batch if newest is None else batch.filter(F.col("seq") > newest)
    before = totals.select("license_plate", F.col("alarms").alias("before"))
    counted = running_alarm_count(fresh).join(before, "license_plate", "left").withColumn(
        "running_alarms", F.col("running_alarms") + F.coalesce("before", F.lit(0)))
    out = f"{work}/counts/batch={batch_id}"
    counted.select("seq", "license_plate", "type", "running_alarms").write.mode("overwrite").parquet(out)
    written = batch.sparkSession.read.schema(COUNTS).parquet(out)
    now = written.select("license_plate", F.col("running_alarms").alias("alarms"), F.col("seq").alias("last_seq"))
    totals.unionByName(now).groupBy("license_plate").agg(F.max("alarms").alias("alarms"), F.max("last_seq").alias("last_seq")).write.mode(
        "overwrite").parquet(f"{work}/totals/slot={batch_id % 2}")
