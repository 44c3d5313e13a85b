"""Windows over readings in arrival order, as a stream that can stop and go on.

Spark's own watermark moves once per micro-batch; here every reading meets the
watermark that the readings before it left, so results do not depend on how the
input is cut into batches. ``foreachBatch`` feeds the batches, and each leaves
below the work folder

- ``windows/batch=<id>``: mergeable sums of the windows it changed or found open,
- ``newest/batch=<id>``: the largest event time so far.

The next batch reads only these two. A replayed batch starts from the one before
it and replaces its own folders, so nothing is lost or counted twice. Batches must
follow arrival order; inside a batch the readings may come in any order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.arrival import GATE, with_prior_max
from ..operators.health import KEYS


MARKS = ("revised", "known", "provisional")


@dataclass(frozen=True)
class ArrivalWindows:
    """How a job orders readings, how late they may come, and what it computes per window.

    ``sums`` takes readings with the column ``GATE`` and returns mergeable sums per
    window; ``finish`` turns them into the job's columns and passes on those it is told to. ``bucket`` rises with
    ``order``, and ``width`` of it go to one task.
    """

    sums: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame, tuple[str, ...]], DataFrame]
    allowed_ms: int
    order: tuple[str, ...]
    bucket: str
    width: int


def _merged(column: str) -> Column:
    return (F.max(column) if column == "last_key" else F.sum(column)).alias(column)


def add_readings(readings: DataFrame, batch_id: int, work: str, job: ArrivalWindows) -> DataFrame:
    """Add one batch of readings to the windows and return those it changed or closed.

    Besides the job's columns: ``revised`` (a reading of this batch counted),
    ``known`` (the window had readings before) and ``provisional`` (still open).
    """
    spark = readings.sparkSession
    readings = readings.persist()
    try:
        before = spark.read.parquet(f"{work}/newest/batch={batch_id - 1}").first()["newest"] if batch_id else None
        here = readings.agg(F.max("event_ms")).first()[0]
        newest = max((t for t in (before, here) if t is not None), default=None)
        seen = F.greatest("prior_max", F.lit(before).cast("long"))
        gated = with_prior_max(readings, list(job.order), job.bucket, job.width).withColumn(GATE, seen - job.allowed_ms)
        sums = job.sums(gated)
        columns = [c for c in sums.columns if c not in KEYS]
        windows = sums.withColumns({"revised": F.lit(True), "known": F.lit(False)})
        if before is not None:
            stored = spark.read.schema(sums.schema).parquet(f"{work}/windows/batch={batch_id - 1}")
            still_open = stored.filter(F.col("window_end") > before - job.allowed_ms)
            both = windows.unionByName(still_open.withColumns({"revised": F.lit(False), "known": F.lit(True)}))
            windows = both.groupBy(*KEYS).agg(*map(_merged, columns), F.bool_or("revised").alias("revised"), F.bool_or("known").alias("known"))
        windows.write.mode("overwrite").parquet(f"{work}/windows/batch={batch_id}")
        spark.range(1).select(F.lit(newest).cast("long").alias("newest")).write.mode("overwrite").parquet(f"{work}/newest/batch={batch_id}")
    finally:
        readings.unpersist()
    stored = spark.read.schema(windows.schema).parquet(f"{work}/windows/batch={batch_id}")
    is_open = F.lit(newest is None) | (F.col("window_end") > F.lit(newest).cast("long") - job.allowed_ms)
    marked = stored.withColumn("provisional", F.coalesce(is_open, F.lit(True)))
    return job.finish(marked, MARKS)


def feed_changes(windows: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """What a batch changes in the alarm feeds: one row per window and kind that fires or no longer does.

    A row with ``active`` false takes back an earlier one of the same window and kind.
    """
    kinds = F.array(*[F.struct(F.lit(k).alias("alarm_kind"), F.coalesce(c, F.lit(False)).alias("active")) for k, c in flags.items()])
    rows = windows.filter("revised").select(*KEYS, "known", F.inline(kinds))
    return rows.filter("active or known").drop("known")
