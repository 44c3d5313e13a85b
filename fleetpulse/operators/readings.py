"""Flat reading columns from the nested telemetry rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_ms

CM = "collected_metrics"


def powertrain_type(cm: Column | None = None) -> Column:
    """'hybrid' if the hybrid block is present, else 'electric' if that is, else 'termic'."""
    cm = F.col(CM) if cm is None else cm
    return (
        F.when(cm["hybrid"].isNotNull(), F.lit("hybrid"))
        .when(cm["electric"].isNotNull(), F.lit("electric"))
        .otherwise(F.lit("termic"))
    )


def battery_temperature(cm: Column | None = None) -> Column:
    """Battery temperature of the hybrid block if present, else of the electric block."""
    cm = F.col(CM) if cm is None else cm
    return (
        F.when(cm["hybrid"].isNotNull(), cm["hybrid"]["battery_temperature"])
        .when(cm["electric"].isNotNull(), cm["electric"]["battery_temperature"])
    )


def has_battery(cm: Column | None = None) -> Column:
    cm = F.col(CM) if cm is None else cm
    return cm["hybrid"].isNotNull() | cm["electric"].isNotNull()


def health_readings(telemetry: DataFrame, null_time_as_zero: bool = True) -> DataFrame:
    """The columns the window jobs need, one row per telemetry row.

    Only the nested fields used here are read; Spark prunes the rest of the
    struct at the Parquet scan.
    """
    cm = F.col(CM)
    return telemetry.select(
        "seq",
        "license_plate",
        epoch_ms("timestamp", null_as_zero=null_time_as_zero).alias("event_ms"),
        powertrain_type(cm).alias("type"),
        cm["tyre_pressure"].alias("tyre_pressure"),
        cm["speed"].alias("speed"),
        cm["engine_status"].alias("engine_status"),
        cm["brake_status"].alias("brake_status"),
        has_battery(cm).alias("has_battery"),
        battery_temperature(cm).alias("battery_temperature"),
        cm["hybrid"]["battery_temperature"].alias("hybrid_battery_temperature"),
        cm["electric"]["battery_temperature"].alias("electric_battery_temperature"),
    )
