"""Order-dependent computations that stay distributed under key skew.

A window function partitioned by plate alone sends every row of a plate to
one task; the placeholder plate that misconfigured devices send can hold a
large share of all rows. The helpers here split each key's order into
buckets (ranges of the ordering column), run the window function per
(key, bucket), and carry what crosses a bucket edge through a small table
with one row per (key, bucket). Bucket widths are fixed, so a single far-off
value only adds a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
SEQ_BUCKET = 50_000     # arrival numbers in one bucket


def _bucket(col: str, width: int) -> Column:
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def prior_max(df: DataFrame, value: str, order: list[str], bucket_col: str, width: int,
              out: str = "prior_max") -> DataFrame:
    """Largest ``value`` among rows strictly earlier in ``order`` (null if none).

    With a single ``order`` column, rows sharing its value are simultaneous
    and see the same result; with several columns the order must be unique.
    ``bucket_col`` is a long that rises with the order (the order column
    itself, or the time of a time-ordered log).
    """
    b = "_bucket"
    d = df.withColumn(b, _bucket(bucket_col, width))
    per_bucket = d.groupBy(b).agg(F.max(value).alias("_bmax"))
    before = per_bucket.select(
        b, F.max("_bmax").over(Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    w = Window.partitionBy(b).orderBy(*order)
    if len(order) == 1:
        w = w.rangeBetween(Window.unboundedPreceding, -1)
    else:
        w = w.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_within", F.max(value).over(w))
    d = d.join(before, b, "left")
    return d.withColumn(out, F.greatest("_before", "_within")).drop(b, "_before", "_within")


def running_total(df: DataFrame, keys: list[str], order: str, value: Column | str, width: int,
                  out: str = "running_total") -> DataFrame:
    """Per key, the sum of ``value`` over rows whose ``order`` is not above this row's.

    ``order`` must be unique within a key.
    """
    b = "_bucket"
    value = F.col(value) if isinstance(value, str) else value
    d = df.withColumn("_v", value).withColumn(b, _bucket(order, width))
    inside = F.sum("_v").over(Window.partitionBy(*keys, b).orderBy(order)
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_inside", inside)
    totals = d.groupBy(*keys, b).agg(F.sum("_v").alias("_bt"))
    before = totals.select(*keys, b, F.coalesce(
        F.sum("_bt").over(Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    d = d.join(before, [*keys, b], "left")
    return d.withColumn(out, F.col("_before") + F.col("_inside")).drop(b, "_v", "_inside", "_before")


def previous_row(df: DataFrame, keys: list[str], order: list[str], bucket_col: str, width: int,
                 carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``carry`` columns within each key, in ``order``.

    Within a (key, bucket) it is a plain ``lag``; the first row of a bucket
    takes the last row of the key's previous non-empty bucket.
    """
    b = "_bucket"
    d = df.withColumn(b, _bucket(bucket_col, width)).withColumn("_row", F.struct(*carry))
    w = Window.partitionBy(*keys, b).orderBy(*order)
    d = d.withColumn("_lag", F.lag("_row").over(w))
    lasts = d.groupBy(*keys, b).agg(F.max_by("_row", F.struct(*order)).alias("_last"))
    carried = lasts.select(*keys, b, F.lag("_last").over(Window.partitionBy(*keys).orderBy(b)).alias("_from_before"))
    d = d.join(carried, [*keys, b], "left")
    prev = F.when(F.col("_lag").isNotNull(), F.col("_lag")).otherwise(F.col("_from_before"))
    d = d.withColumn("_prev", prev)
    for c in carry:
        d = d.withColumn(prefix + c, F.col("_prev")[c])
    return d.drop(b, "_row", "_lag", "_from_before", "_prev")


def last_known(df: DataFrame, keys: list[str], order: list[str], bucket_col: str, width: int,
               values: list[str], is_source: str, prefix: str = "last_") -> DataFrame:
    """As-of lookup: for every row, the latest non-null value of each ``values`` column
    among source rows (``is_source`` true) of the same key at or before it in ``order``.

    Put source rows before probe rows that tie on time by including a
    tie-breaking column in ``order``.
    """
    b = "_bucket"
    d = df.withColumn(b, _bucket(bucket_col, width))
    w = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for v in values:
        src = F.when(F.col(is_source), F.col(v))
        d = d.withColumn("_in_" + v, F.last(src, ignorenulls=True).over(w))
    aggs = [F.max_by(F.when(F.col(is_source), F.col(v)),
                     F.when(F.col(is_source) & F.col(v).isNotNull(), F.struct(*order))).alias("_bl_" + v)
            for v in values]
    per_bucket = d.groupBy(*keys, b).agg(*aggs)
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, b, *[F.last("_bl_" + v, ignorenulls=True).over(wb).alias("_cb_" + v)
                                          for v in values])
    d = d.join(carried, [*keys, b], "left")
    for v in values:
        d = d.withColumn(prefix + v, F.coalesce(F.col("_in_" + v), F.col("_cb_" + v)))
    return d.drop(b, *["_in_" + v for v in values], *["_cb_" + v for v in values])
