"""Fleet reports, audits and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dashboard as DB
from ..operators import documents as D
from ..operators import quality as Q
from ..operators import reporting as R
from ..operators import rollups as U
from ..operators import ridership
from ..operators import trips as TR
from ..operators.dashboard import ZONE
from ..operators.readings import health_readings
from ..schemas import DASHBOARD_TOPIC
from ..session import run_folder
from ..sources import tables as T
from .health import vehicle_health


def range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.range_audit(T.telemetry(spark, data_dir))


def step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.step_audit(T.telemetry(spark, data_dir))


def fuel_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.fuel_consumption(T.telemetry(spark, data_dir))


def refill_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.refill_events(T.telemetry(spark, data_dir))


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.registry_audit(T.telemetry(spark, data_dir), T.vehicles(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_readings(T.telemetry(spark, data_dir))


def status_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.status_text_audit(T.telemetry(spark, data_dir))


def retired_vehicle_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.retired_vehicle_activity(T.telemetry(spark, data_dir), T.vehicles(spark, data_dir))


def fleet_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fleet_activity_hourly(T.telemetry(spark, data_dir))


def active_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.active_vehicles_approx(T.telemetry(spark, data_dir))


def tyre_pressure_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tyre_pressure_quantiles_approx(T.telemetry(spark, data_dir))


def alarm_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alarm_rate_windows(T.alarm_events(spark, data_dir))


def alarm_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alarm_context(T.alarm_events(spark, data_dir), T.telemetry(spark, data_dir))


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alarm_episodes(vehicle_health(spark, data_dir))


def fleet_alarm_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fleet_alarm_daily(vehicle_health(spark, data_dir))


def vehicle_alarm_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.vehicle_alarm_ranking(vehicle_health(spark, data_dir))


def _dashboard_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.parse_summaries(T.broker_records(spark, data_dir), DASHBOARD_TOPIC)


def dashboard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.dashboard_rows(_dashboard_summaries(spark, data_dir))


def fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.fleet_snapshot(_dashboard_summaries(spark, data_dir))


def trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle's trips with duration, distance, passengers and fuel."""
    return TR.trip_report(T.telemetry(spark, data_dir))


def ridership_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boardings and alightings per map area and local hour of day, to plan routes and timetables."""
    return ridership.ridership_map(T.telemetry(spark, data_dir), ZONE)


def depot_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles on the road, trips, kilometres, fuel and alarms per depot and day."""
    return TR.depot_daily_report(trip_report(spark, data_dir), T.vehicles(spark, data_dir), T.alarm_events(spark, data_dir), ZONE)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many windows and vehicles each alarm threshold would flag, to choose thresholds."""
    return U.threshold_sweep(health_readings(T.telemetry(spark, data_dir)))


def engine_alarm_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly vehicle features with a label: does an engine alarm follow within 24 hours?"""
    return U.engine_alarm_dataset(T.telemetry(spark, data_dir), T.alarm_events(spark, data_dir))


def telemetry_rollup_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Minute, hour and day tables of every metric, from one scan of the readings.

    They are written to ``minute``, ``hour`` and ``day`` below the work folder; the coarser
    ones are merged from the minutes. Returns the rows of all three.
    """
    run = work or run_folder(spark, "rollup")
    U.minute_sums(T.telemetry(spark, data_dir)).write.mode("overwrite").parquet(f"{run}/minute")
    minutes = spark.read.parquet(f"{run}/minute")
    for resolution, start in (("hour", U.hour_start()), ("day", U.local_day_start(ZONE))):
        U.merged_sums(minutes, start).write.mode("overwrite").parquet(f"{run}/{resolution}")
    rows = [U.rollup_rows(spark.read.schema(minutes.schema).parquet(f"{run}/{r}"), r) for r in ("minute", "hour", "day")]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
