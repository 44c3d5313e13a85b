"""Live dashboard: refresh the frame of the newest completed window once per second.

The summary stream (the dashboard topic, from its latest position on Kafka)
is merged into a small table that keeps the newest revision of each plate
and window for the latest window ends; every micro-batch writes a new
version of that table and hands the recomputed frame to ``on_frame`` (for
example a terminal or web front end).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dashboard import live_dashboard


def start_live_dashboard(summaries: DataFrame, state_dir: str, checkpoint: str,
                         on_frame: Callable[[DataFrame], None], refresh: str = "1 second",
                         available_now: bool = False):
    """Start the refresh loop; returns the running query.

    ``summaries`` is a stream of parsed summary rows with their broker
    position (timestamp, partition, offset). The frame shows the last window
    before the newest one, so the state table holds these two window ends only.
    """
    def previous_version(spark, batch_id: int) -> str | None:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(state_dir)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None
        names = [st.getPath().getName() for st in fs.listStatus(path)]
        done = sorted(n for n in names if n.startswith("v") and n[1:].isdigit() and int(n[1:]) < batch_id
                      and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{state_dir}/{n}/_SUCCESS")))
        return f"{state_dir}/{done[-1]}" if done else None

    def refresh_frame(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = previous_version(spark, batch_id)
        current = batch if prev is None else spark.read.parquet(prev).unionByName(batch)
        keys = ["license_plate", "window_end"]
        rest = [c for c in current.columns if c not in keys]
        newest = F.max_by(F.struct(*rest), F.struct("timestamp", "partition", "offset")).alias("_r")
        merged = current.groupBy(*keys).agg(newest).select(*keys, *[F.col("_r")[c].alias(c) for c in rest])
        keep = merged.select("window_end").distinct().orderBy(F.col("window_end").desc()).limit(2)
        merged = merged.join(keep, "window_end", "left_semi")
        # Each batch writes its own version folder; a replayed batch rewrites only its own.
        version = f"{state_dir}/v{batch_id:012d}"
        merged.write.mode("overwrite").parquet(version)
        on_frame(live_dashboard(spark.read.parquet(version)))

    w = summaries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh_frame)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=refresh)
    return w.start()
