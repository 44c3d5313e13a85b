"""Fleet reports built on the health windows, the alarm log and the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import HealthThresholds
from ..functions.time import epoch_ms, local_day, utc_day, utc_hour
from .health import ALARM_KINDS, alarm_feeds
from .ordered import HOUR_MS, SEQ_BUCKET, last_known, running_total
from .readings import CM, powertrain_type
from .windows import expand_windows

ZONE = "Europe/Rome"


def fleet_activity_hourly(telemetry: DataFrame) -> DataFrame:
    """Readings and distinct plates per UTC hour of event time."""
    r = telemetry.filter(F.col("timestamp").isNotNull()).select(
        "license_plate", utc_hour(epoch_ms("timestamp")).alias("hour"))
    return r.groupBy("hour").agg(F.count(F.lit(1)).alias("readings"),
                                 F.count_distinct("license_plate").alias("vehicles"))


def active_vehicles_approx(telemetry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings per UTC hour and a HyperLogLog++ estimate of distinct plates.

    The sketch keeps a fixed-size state per hour however many rows an hour
    has, so the aggregate stays cheap over very long histories.
    """
    r = telemetry.filter(F.col("timestamp").isNotNull()).select(
        "license_plate", utc_hour(epoch_ms("timestamp")).alias("hour"))
    return r.groupBy("hour").agg(F.count(F.lit(1)).alias("readings"),
                                 F.approx_count_distinct("license_plate", rsd).alias("vehicles_approx"))


def tyre_pressure_quantiles_approx(telemetry: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of tyre pressure per powertrain and UTC day."""
    cm = F.col(CM)
    r = telemetry.filter(F.col("timestamp").isNotNull() & cm["tyre_pressure"].isNotNull()).select(
        powertrain_type(cm).alias("type"), utc_day(epoch_ms("timestamp")).alias("day"),
        cm["tyre_pressure"].alias("tp"))
    agg = r.groupBy("type", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("tp", [0.5, 0.95], accuracy).alias("q"))
    return agg.select("type", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def alarm_rate_windows(alarms: DataFrame, size_ms: int = 3_600_000, slide_ms: int = 900_000) -> DataFrame:
    """Fired alarms and distinct plates per alarm type in sliding windows (1 h every 15 min)."""
    a = alarms.select("type", "license_plate", epoch_ms("timestamp").alias("event_ms"))
    a = a.filter(F.col("event_ms").isNotNull())
    w = expand_windows(a, "event_ms", size_ms, slide_ms)
    return w.groupBy("type", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("alarms"), F.count_distinct("license_plate").alias("plates"))


def alarm_context(alarms: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Each alarm with its vehicle's last known position and passenger count at firing time.

    An as-of join written as a union of both inputs ordered per plate by
    event time; telemetry rows sort before an alarm at the same millisecond.
    """
    cm = F.col(CM)
    probes = alarms.select(
        "seq", "type", "license_plate", epoch_ms("timestamp").alias("event_ms"),
        F.lit(1).alias("ord"), F.lit(False).alias("src"),
        F.lit(None).cast("struct<latitude:double,longitude:double>").alias("gps"),
        F.lit(None).cast("int").alias("num_psg"))
    src = telemetry.filter(F.col("timestamp").isNotNull()).select(
        "seq", F.lit(None).cast("string").alias("type"), "license_plate", epoch_ms("timestamp").alias("event_ms"),
        F.lit(0).alias("ord"), F.lit(True).alias("src"), cm["gps"].alias("gps"), cm["num_psg"].alias("num_psg"))
    both = src.unionByName(probes)
    j = last_known(both, ["license_plate"], ["event_ms", "ord", "seq"], "event_ms", HOUR_MS,
                   ["gps", "num_psg"], "src")
    out = j.filter(~F.col("src"))
    return out.select("seq", "type", "license_plate", F.col("event_ms").alias("fired_ms"),
                      F.col("last_gps")["latitude"].alias("latitude"),
                      F.col("last_gps")["longitude"].alias("longitude"),
                      F.col("last_num_psg").alias("num_psg"))


def running_alarm_count(alarms: DataFrame) -> DataFrame:
    """After every alarm message (copies sharing a seq count once), the plate's running total."""
    msgs = alarms.dropDuplicates(["seq"]).select("seq", "license_plate", "type")
    r = running_total(msgs, ["license_plate"], "seq", F.lit(1).cast("long"), SEQ_BUCKET, out="running_alarms")
    return r.select("seq", "license_plate", "type", "running_alarms")


def alarm_episodes(summary: DataFrame, slide_ms: int = 5000) -> DataFrame:
    """Runs of consecutive alarmed windows per plate and alarm kind.

    A window begins an episode unless the one before it is a slide earlier;
    counting the beginnings numbers the episodes. Windows are unique per plate
    and kind, so a day adds at most 86,400,000 / slide rows to one of them,
    however many readings the plate sends.
    """
    feeds = alarm_feeds(summary).select("license_plate", "alarm_kind", "window_start", "window_end")
    in_order = Window.partitionBy("license_plate", "alarm_kind").orderBy("window_start")
    follows = F.coalesce(F.col("window_start") - F.lag("window_start").over(in_order) == slide_ms, F.lit(False))
    numbered = feeds.withColumn("_begins", (~follows).cast("long")).withColumn("_episode", F.sum("_begins").over(in_order))
    return numbered.groupBy("license_plate", "alarm_kind", "_episode").agg(
        F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows")).drop("_episode")


def fleet_alarm_daily(summary: DataFrame, zone: str = ZONE) -> DataFrame:
    """Alarmed windows and affected plates per powertrain, local day and alarm kind."""
    feeds = alarm_feeds(summary).withColumn("day", local_day("window_start", zone))
    return feeds.groupBy("type", "day", "alarm_kind").agg(
        F.count(F.lit(1)).alias("windows"), F.count_distinct("license_plate").alias("vehicles"))


def vehicle_alarm_ranking(summary: DataFrame, top: int = 10) -> DataFrame:
    """The plates with the most windows in any alarm (ties by plate), ranked 1..top."""
    any_flag = F.lit(False)
    for _, c in ALARM_KINDS:
        any_flag = any_flag | F.coalesce(F.col(c), F.lit(False))
    per_plate = summary.filter(any_flag).groupBy("license_plate").agg(F.count(F.lit(1)).alias("alarm_windows"))
    best = per_plate.orderBy(F.col("alarm_windows").desc(), F.col("license_plate").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("alarm_windows").desc(), F.col("license_plate").asc())).cast("int"))
    return ranked.select("rank", "license_plate", "alarm_windows")
