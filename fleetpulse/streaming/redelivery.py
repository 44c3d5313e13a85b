"""The redelivery filter over a stream, with a memory of each id's recent messages.

Each batch leaves the ids of recently kept messages below the work folder, and the
next one puts them before its own messages. Late messages are judged like all
others; none is lost to a watermark. A replayed batch starts from the memory of the
one before it and gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ingest import HORIZON_MS, drop_redeliveries

REMEMBERED = 20     # messages of one id
RECENT = "seq long, mid int, received_at timestamp"


def filter_copies(messages: DataFrame, work: str, batch_id: int, send: Callable[[DataFrame], None]) -> None:
    """Pass the messages of a batch that are no redelivered copies to ``send``.

    ``work/recent`` remembers of every id the last ``REMEMBERED`` kept messages to arrive,
    and all that were received within the horizon of the last one. Receive times of other
    ids do not matter, so one wrong clock empties no memory. There are 65,535 ids at most.
    Only a copy that comes more than ``REMEMBERED`` messages of its id after its original,
    in a later batch, may be missed.
    """
    spark = messages.sparkSession
    messages = messages.withColumn("earlier", F.lit(False))
    if batch_id:
        recent = spark.read.schema(RECENT).parquet(f"{work}/recent/batch={batch_id - 1}")
        # Kept messages count as originals, whatever flag they came with.
        originals = recent.withColumns({"dup": F.lit(False), "earlier": F.lit(True)})
        messages = messages.unionByName(originals, allowMissingColumns=True)
    kept = drop_redeliveries(messages).persist()
    try:
        latest = Window.partitionBy("mid").orderBy(F.desc("seq"))
        apart = F.abs(F.unix_millis("received_at") - F.unix_millis(F.first("received_at").over(latest)))
        (kept.select("seq", "mid", "received_at", F.row_number().over(latest).alias("_place"), apart.alias("_apart"))
         .filter((F.col("_place") <= REMEMBERED) | (F.col("_apart") <= HORIZON_MS)).select("seq", "mid", "received_at")
         .write.mode("overwrite").parquet(f"{work}/recent/batch={batch_id}"))
        send(kept.filter(~F.col("earlier")).drop("earlier"))
    finally:
        kept.unpersist()
