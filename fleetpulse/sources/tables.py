"""Parquet tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; filters and column selections later push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry")


def alarm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alarm_events")


def broker_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "broker_records")


def device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_messages")


def vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicles")


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contacts")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
