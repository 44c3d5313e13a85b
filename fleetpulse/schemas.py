"""Declared schemas of the JSON payloads on the broker topics."""

from __future__ import annotations

from pyspark.sql import types as T

GPS = T.StructType([T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())])

METRICS = T.StructType([
    T.StructField("gps", GPS),
    T.StructField("speed", T.DoubleType()),
    T.StructField("tyre_pressure", T.DoubleType()),
    T.StructField("brake_status", T.StringType()),
    T.StructField("engine_status", T.StringType()),
    T.StructField("num_psg", T.IntegerType()),
    T.StructField("environmental", T.StructType([
        T.StructField("temperature", T.DoubleType()), T.StructField("humidity", T.DoubleType())])),
    T.StructField("termic", T.StructType([
        T.StructField("fuel_level", T.DoubleType()), T.StructField("fuel_consumption", T.DoubleType())])),
    T.StructField("hybrid", T.StructType([
        T.StructField("battery_level", T.DoubleType()), T.StructField("battery_temperature", T.DoubleType()),
        T.StructField("fuel_level", T.DoubleType()), T.StructField("fuel_consumption", T.DoubleType())])),
    T.StructField("electric", T.StructType([
        T.StructField("battery_level", T.DoubleType()), T.StructField("battery_temperature", T.DoubleType())])),
])

# Telemetry message. ``timestamp`` is read as text so that numbers and
# numeric strings are both accepted and anything else can be rejected.
TELEMETRY_PAYLOAD = T.StructType([
    T.StructField("license_plate", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("collected_metrics", METRICS),
])

# Telemetry as stored in tables: the event time is a double.
TELEMETRY_ROW = T.StructType([
    T.StructField("license_plate", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("collected_metrics", METRICS),
])

INFO_AUTOBUS = T.StructType([T.StructField("gps", GPS), T.StructField("num_psg", T.IntegerType())])

ALARM_PAYLOAD = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("license_plate", T.StringType()),
    T.StructField("info_autobus", INFO_AUTOBUS),
    T.StructField("created_at", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# Window summary message, as the edge job publishes it.
SUMMARY_PAYLOAD = T.StructType([
    T.StructField("license_plate", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("avg_tyre_press", T.DoubleType()),
    T.StructField("count_engine_stat", T.LongType()),
    T.StructField("count_brake_stat", T.LongType()),
    T.StructField("alarm_tyre_press", T.BooleanType()),
    T.StructField("alarm_engine_stat", T.BooleanType()),
    T.StructField("alarm_brake_stat", T.BooleanType()),
    T.StructField("avg_battery_temp", T.DoubleType()),
    T.StructField("alarm_battery_temp", T.BooleanType()),
])

# Any payload, for routing: only the type field matters.
TYPE_ONLY = T.StructType([T.StructField("type", T.StringType())])

TELEMETRY_TOPICS = ["fleet.telemetry.bus.termic", "fleet.telemetry.bus.hybrid", "fleet.telemetry.bus.electric"]
ALARM_TOPICS = ["fleet.alarm.bus.enginelight", "fleet.alarm.bus.panicbutton"]
PROCESSING_DATA_TOPICS = ["fleet.processing.bus.data.termic", "fleet.processing.bus.data.hybrid",
                          "fleet.processing.bus.data.electric"]
DASHBOARD_TOPIC = "fleet.processing.bus.dashboard"
STORAGE_TOPIC = "fleet.processing.bus.storage"
DEVICE_TOPICS = ["fleet/telemetry/bus/termic", "fleet/telemetry/bus/hybrid", "fleet/telemetry/bus/electric",
                 "fleet/alarm/bus/enginelight", "fleet/alarm/bus/panicbutton"]
