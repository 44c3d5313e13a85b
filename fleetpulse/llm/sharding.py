"""Stable shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_GROUPS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key; with one more shard a key stays or moves to the new one.

    Each key follows its own pseudo-random series of jumps to ever higher shards and ends
    at the last one below ``shards``. All keys jump together until none is left.
    """
    state = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / ((state[moving] >> np.uint64(33)) + np.uint64(1)))).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key, shards: int):
    """Column with the shard of a long column; a null key counts as 0."""

    @F.pandas_udf("int")
    def placed(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64, na_value=0), shards), dtype="int32")

    return placed(F.coalesce(F.col(key) if isinstance(key, str) else key, F.lit(0)).cast("long"))


def with_slots(rows: DataFrame, shard_column: str, order: list[str]) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as ``slot``.

    Rows are numbered inside 1024 hashed groups of each shard, so no task sorts a whole
    shard; a table with one row a group then says where each group begins.
    """
    hashed = F.xxhash64(*order)
    grouped = rows.withColumn("_hash", hashed).withColumn("_group", F.pmod("_hash", F.lit(SLOT_GROUPS)))
    sizes = grouped.groupBy(shard_column, "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard_column).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard_column, "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard_column, "_group").orderBy("_hash", *order)
    numbered = grouped.withColumn("_at", F.row_number().over(within) - 1)
    return numbered.join(starts, [shard_column, "_group"]).withColumn("slot", F.col("_start") + F.col("_at")).drop("_hash", "_group", "_start", "_at")


def assign_shards(rows: DataFrame, key: str, shards: int, order: list[str]) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``), ``slot`` within it and ``grown_shard``, the shard once there is one more.

    The shard depends on the key and the number of shards alone. ``order`` names columns
    that tell the rows apart; rows equal in all of them may swap their slots.
    """
    placed = rows.withColumn("shard", shard_of(key, shards)).withColumn("grown_shard", shard_of(key, shards + 1))
    return with_slots(placed, "shard", order)
