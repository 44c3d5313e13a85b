"""JSON messages in a folder: one JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_json_messages(df: DataFrame, path: str) -> None:
    """Write each row as a JSON object (null fields left out)."""
    df.write.mode("errorifexists").json(path)


def read_json_messages(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read JSON messages back with a declared schema (no inference)."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
