"""Arrival-order semantics: watermarks, late readings and lateness-bounded windows.

A streaming job sees readings in arrival order. Its watermark after a
reading is the largest event time seen so far minus the tolerated disorder;
a reading still counts in a window only while the watermark has not passed
the window's end by more than the allowed lateness.

Here that rule is evaluated per reading, exactly and in batch: ``M`` is the
largest event time among readings that arrived strictly earlier (a prefix
maximum, see ``ordered.prior_max``), and each reading is kept in a window
only if ``window_end > M - disorder - lateness``. The result is the final
output of the streaming job however its input is cut into micro-batches, so
the same code audits a stream after the fact and backs its tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DISORDER_MS, HEALTH_WINDOW, LATENESS_MS, PROFILE_DISORDER_MS, PROFILE_WINDOW, HealthThresholds
from ..functions.time import utc_day
from .health import PROFILE_COLUMNS, finish_summary, health_partials, profile_alert_kinds, vehicle_health_profile
from .ordered import prior_max

GATE = "_min_window_end"


def with_prior_max(readings: DataFrame, order: list[str], bucket_col: str, width: int,
                   out: str = "prior_max") -> DataFrame:
    """Attach M, the largest event_ms among readings strictly earlier in arrival ``order``.

    ``width`` is the span of ``bucket_col`` that one task handles.
    """
    return prior_max(readings, "event_ms", order, bucket_col, width, out=out)


def gated_health(readings_with_m: DataFrame, allowed_ms: int,
                 thresholds: HealthThresholds = HealthThresholds()) -> DataFrame:
    """Health summary over the readings that count: window_end > M - allowed_ms (always without M)."""
    r = readings_with_m.withColumn(GATE, F.col("prior_max") - F.lit(allowed_ms))
    return finish_summary(health_partials(r, HEALTH_WINDOW, min_end=GATE), thresholds)


def gated_profile(readings_with_m: DataFrame, allowed_ms: int = PROFILE_DISORDER_MS) -> DataFrame:
    """The 10 s profile over readings that count, with the list of alert feeds each window is in."""
    r = readings_with_m.withColumn(GATE, F.col("prior_max") - F.lit(allowed_ms))
    p = vehicle_health_profile(r, PROFILE_WINDOW, min_end=GATE)
    return p.select(*PROFILE_COLUMNS, profile_alert_kinds().alias("alert_kinds"))


def _windows_ending_after(base: Column, bound: Column, size_ms: int, slide_ms: int) -> Column:
    """How many of a reading's windows (newest starting at ``base``) end after ``bound``."""
    n = size_ms // slide_ms
    k = F.floor((base + F.lit(size_ms) - bound - F.lit(1)) / F.lit(slide_ms)) + 1
    return F.least(F.greatest(k, F.lit(0)), F.lit(n)).cast("int")


def watermark_audit(readings_with_m: DataFrame, disorder_ms: int = DISORDER_MS, lateness_ms: int = LATENESS_MS,
                    size_ms: int = HEALTH_WINDOW.size_ms, slide_ms: int = HEALTH_WINDOW.slide_ms) -> DataFrame:
    """Per reading: the watermark it met and how many of its windows were on time, late or dropped."""
    n = size_ms // slide_ms
    wm = F.col("prior_max") - F.lit(disorder_ms)
    base = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(slide_ms))
    on_time = F.when(wm.isNull(), F.lit(n)).otherwise(_windows_ending_after(base, wm, size_ms, slide_ms))
    kept = F.when(wm.isNull(), F.lit(n)).otherwise(
        _windows_ending_after(base, wm - F.lit(lateness_ms), size_ms, slide_ms))
    return readings_with_m.select(
        "seq", "license_plate", "event_ms", wm.alias("watermark_ms"),
        on_time.cast("int").alias("windows_on_time"),
        (kept - on_time).cast("int").alias("windows_late"),
        (F.lit(n) - kept).cast("int").alias("windows_dropped"))


def late_arrivals_report(audit: DataFrame, windows: int = HEALTH_WINDOW.size_ms // HEALTH_WINDOW.slide_ms) -> DataFrame:
    """Per plate and UTC day: readings on time, late but still counted, or too late to count."""
    cls = (F.when(F.col("windows_on_time") == windows, F.lit("on_time"))
           .when(F.col("windows_dropped") == windows, F.lit("dropped")).otherwise(F.lit("late")))
    d = audit.select("license_plate", utc_day("event_ms").alias("day"), cls.alias("c"))
    return d.groupBy("license_plate", "day").agg(
        F.count_if(F.col("c") == "on_time").alias("on_time"),
        F.count_if(F.col("c") == "late").alias("late"),
        F.count_if(F.col("c") == "dropped").alias("dropped"))
