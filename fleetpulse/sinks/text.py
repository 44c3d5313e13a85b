"""Rolling text part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_rows(df: DataFrame, path: str, max_records_per_file: int = 100_000, sep: str = "\t") -> None:
    """Write each row as one text line of its columns joined by ``sep``.

    Files roll over every ``max_records_per_file`` lines; Spark's commit
    protocol only exposes complete files once the job succeeds.
    """
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns])
    (df.select(line.alias("value")).write.mode("errorifexists")
     .option("maxRecordsPerFile", max_records_per_file).text(path))


def read_word_counts(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read ``word<sep>count`` lines back into typed rows."""
    lines = spark.read.text(path)
    cut = F.length("value") - F.locate(sep, F.reverse("value")) + 1
    return lines.select(F.substring("value", F.lit(1), cut - 1).alias("word"),
                        F.substring("value", cut + 1, F.lit(1 << 30)).cast("long").alias("count"))
