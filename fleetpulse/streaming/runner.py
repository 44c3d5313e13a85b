"""Running streaming queries to completion and writing their batches idempotently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_writer(path: str, partition_cols: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch under ``path/batch=<id>``.

    Replaying a batch id overwrites the same folder, so output is exactly
    once even though delivery is at least once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols, "batch").parquet(path))
    return write


def run_available(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "update", name: str | None = None) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    w = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(on_batch).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
