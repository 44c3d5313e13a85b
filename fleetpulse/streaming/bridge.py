"""The ingestion bridge as a stream: device messages to broker topics, without redelivered copies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import is_json, payload_text
from ..operators.ingest import routed_topics
from ..schemas import DEVICE_TOPICS
from ..sinks.topics import publish_once
from .redelivery import filter_copies

BRIDGED = "seq long, value binary, header_value string, batch int, topic string"


def bridge_batches(work: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that forwards messages to the topic log ``work/log``.

    Messages whose payload is not JSON go to ``work/rejects``.
    """
    def forward(batch: DataFrame, batch_id: int) -> None:
        taken = batch.filter(F.col("topic").isin(DEVICE_TOPICS)).select("seq", "topic", "mid", "dup", "received_at", "payload")
        taken = taken.withColumn("valid", is_json(payload_text("payload"))).persist()

        def publish(kept: DataFrame) -> None:
            publish_once(kept.select("seq", F.explode(routed_topics("topic")).alias("topic"), F.col("payload").alias("value"),
                                     F.lit("JSON").alias("header_value")), f"{work}/log", batch_id)
        try:
            (taken.filter(~F.col("valid")).drop("valid").withColumn("reason", F.lit("invalid_json"))
             .write.mode("overwrite").parquet(f"{work}/rejects/batch={batch_id}"))
            filter_copies(taken.filter("valid").drop("valid"), work, batch_id, publish)
        finally:
            taken.unpersist()
    return forward
