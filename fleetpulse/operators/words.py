"""Text: lines of documents and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Line separators: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"
# Runs of Unicode white space (the White_Space property) and of the four ASCII separators.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]+"


def text_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line of each non-null text, numbered from 1; a trailing separator adds no line."""
    parts = F.split(F.col(text_col), LINE_BREAK, -1)
    d = docs.filter(F.col(text_col).isNotNull()).select(id_col, parts.alias("_p"))
    d = d.select(id_col, F.posexplode("_p").alias("_i", "line"), F.size("_p").alias("_n"))
    d = d.filter(~((F.col("_i") == F.col("_n") - 1) & (F.col("line") == "")))
    return d.select(id_col, (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def words(lines: DataFrame, text_col: str) -> DataFrame:
    """Every word (maximal run of non-white-space characters), one per row."""
    w = lines.filter(F.col(text_col).isNotNull()).select(F.explode(F.split(F.col(text_col), WHITE_SPACE, -1)).alias("word"))
    return w.filter(F.col("word") != "")


def word_count(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each word, counted with a map-side partial aggregate."""
    return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
