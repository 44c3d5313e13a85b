"""Streaming health windows on event time.

``health_windows_stream`` is the edge job's aggregate as a Structured
Streaming query: a watermark on event time, 60 s windows sliding every 5 s,
and the same exact aggregates as the batch summary. In append mode a window
is emitted once, when the watermark passes its end; in update mode every
micro-batch emits the windows it changed, which is how late readings revise
windows that already fired. Sinks write per batch id, so a batch replayed
after a restart replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import HEALTH_WINDOW, HealthThresholds, WindowSpec
from ..operators.health import finish_summary, health_aggregates, health_inputs, with_type


def health_windows_stream(readings: DataFrame, delay_ms: int | None,
                          thresholds: HealthThresholds = HealthThresholds(),
                          window: WindowSpec = HEALTH_WINDOW) -> DataFrame:
    """Health summaries of a readings stream; ``delay_ms`` None means no watermark (unbounded lateness)."""
    r = readings.select(*health_inputs(), F.timestamp_millis("event_ms").alias("event_time"))
    if delay_ms is not None:
        r = r.withWatermark("event_time", f"{int(delay_ms)} milliseconds")
    w = F.window("event_time", f"{window.size_ms} milliseconds", f"{window.slide_ms} milliseconds")
    agg = r.groupBy("license_plate", w.alias("w")).agg(*health_aggregates())
    agg = agg.select("*", F.unix_millis("w.start").alias("window_start"), F.unix_millis("w.end").alias("window_end"))
    return finish_summary(with_type(agg.drop("w")), thresholds)


def sliding_count_stream(readings: DataFrame, window: WindowSpec = HEALTH_WINDOW) -> DataFrame:
    """Readings per plate and sliding window, without a lateness bound."""
    w = F.window(F.timestamp_millis("event_ms"), f"{window.size_ms} milliseconds", f"{window.slide_ms} milliseconds")
    agg = readings.groupBy("license_plate", w.alias("w")).agg(F.count(F.lit(1)).alias("count"))
    return agg.select("license_plate", F.unix_millis("w.start").alias("window_start"),
                      F.unix_millis("w.end").alias("window_end"), "count")


def latest_by_batch(df: DataFrame, keys: list[str]) -> DataFrame:
    """Final state of an upserted table: for each key, the row of the newest batch."""
    cols = [c for c in df.columns if c not in keys and c != "batch"]
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
    return g.select(*keys, *[F.col("_r")[c].alias(c) for c in cols])
