"""Messages that reached only one of the two topics they are sent to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import DASHBOARD_TOPIC, PROCESSING_DATA_TOPICS, STORAGE_TOPIC, TELEMETRY_TOPICS

TWIN_TOPICS = [*zip(TELEMETRY_TOPICS, PROCESSING_DATA_TOPICS), (STORAGE_TOPIC, DASHBOARD_TOPIC)]


def missing_deliveries(records: DataFrame, twins: list[tuple[str, str]] = TWIN_TOPICS) -> DataFrame:
    """Values held by one topic of a pair and not by the other, each once, with the topic that lacks it.

    ``partition`` and ``offset`` are those of its first record, and ``copies`` counts its
    records. Values are compared by their SHA-256, so that only digests are shuffled; the
    few that are missing somewhere are then looked up by their position.
    """
    other = F.create_map(*(F.lit(t) for a, b in twins for t in (a, b, b, a)))
    sent = records.filter(F.col("topic").isin([t for pair in twins for t in pair]) & F.col("value").isNotNull())
    pair = F.least("topic", other[F.col("topic")])
    held = sent.select("topic", pair.alias("pair"), F.unhex(F.sha2("value", 256)).alias("digest"), F.struct("timestamp", "partition", "offset").alias("at"))
    lost = held.groupBy("pair", "digest").agg(
        F.min("topic").alias("topic"), F.max("topic").alias("last"), F.min("at").alias("at"), F.count("*").alias("copies")).filter("topic = last")
    places = lost.select("topic", "at.partition", "at.offset", "copies")
    return sent.select("topic", "partition", "offset", "value").join(places, ["topic", "partition", "offset"]).select(
        "topic", "partition", "offset", other[F.col("topic")].alias("missing_from"), "copies", "value")
