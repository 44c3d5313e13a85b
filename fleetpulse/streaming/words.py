"""Streaming word count: picked word ids looked up in a fixed word list, counted per word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_pick_counts(picks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Running count per vocabulary word of a stream of picked ids (unknown or null ids count nowhere).

    The word list is a fixed table of a few hundred rows, so it is broadcast
    to the stream's tasks; the count is a streaming aggregate emitted in
    update mode.
    """
    vocab = F.broadcast(vocabulary.select("word_id", "word"))
    joined = picks.select("word_id").join(vocab, "word_id")
    return joined.groupBy("word_id", "word").agg(F.count(F.lit(1)).alias("count"))
