"""Health-window reports over the telemetry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import HEALTH_WINDOW, PROFILE_WINDOW, HealthThresholds
from ..operators import health as H
from ..operators.readings import health_readings
from ..session import run_folder
from ..sources.tables import telemetry


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_readings(telemetry(spark, data_dir))


def vehicle_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plate and 60 s window sliding 5 s: means, critical counts, type and four alarms."""
    return H.vehicle_health(_readings(spark, data_dir))


def avg_tyre_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.avg_tyre_pressure(_readings(spark, data_dir))


def critical_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.critical_status_counts(_readings(spark, data_dir))


def avg_battery_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.avg_battery_temp(_readings(spark, data_dir))


def avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.avg_speed(_readings(spark, data_dir))


def vehicle_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.vehicle_health_profile(_readings(spark, data_dir))


def flag_alarms(spark: SparkSession, data_dir: str, thresholds: HealthThresholds | None = None) -> DataFrame:
    """Alarm flags with validated thresholds (defaults 2.0 bar, 12, 15, 45.0)."""
    return H.flag_alarms(_readings(spark, data_dir), thresholds or HealthThresholds())


def alarm_feeds(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Write each alarm kind's windows to its own output ``work/alarm_kind=<kind>``, from one computation; returns all of them."""
    run = work or run_folder(spark, "alarm-feeds")
    feeds = H.alarm_feeds(vehicle_health(spark, data_dir))
    feeds.write.mode("overwrite").partitionBy("alarm_kind").parquet(run)
    return spark.read.schema(feeds.schema).parquet(run).select(*feeds.columns)


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.profile_alerts(vehicle_health_profile(spark, data_dir))


def sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per plate in 60 s windows sliding 5 s (the sliding-count example)."""
    r = _readings(spark, data_dir)
    return H.sliding_count(r, "license_plate", "event_ms", HEALTH_WINDOW)
