"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate that stays as close to one as the source's target allows:
the rates minimise relative entropy subject to the token constraint of the source,
which makes them exponential in the document's size. The one multiplier of each
source solves a convex dual by Newton steps. Rates end as whole copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.frames import stored

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
GROUP_DOCS = 300
TOLERANCE = 1e-6
MAX_STEPS = 40


def word_count(text: str):
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of ``source, source_size`` rows, one row for each source.

    Sources in code-point order, null last, weigh 3, 1, 2 and so on and share 1.5 times
    the whole size by weight. None gets more than twice its own size: with sources in the
    order in which they reach that limit, the level below the limit is what remains for the
    others by their weights.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(order) - 1, F.lit(3)) + 1).cast("int")))
    weighed = weighed.withColumn("_most", MOST_COPIES * F.col("source_size")).withColumn("_at", F.col("_most") / F.col("_weight"))
    by_limit = Window.orderBy("_at", F.col("source").asc_nulls_last())
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (TOTAL_SHARE * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_most").over(before), F.lit(0))) / F.sum("_weight").over(rest)
    levels = weighed.withColumn("_level", level)
    # From the first source below its limit on, one level holds for all.
    final = F.min(F.when(F.col("_level") < F.col("_at"), F.struct("_at", "_level"))).over(Window.partitionBy())["_level"]
    return levels.select("source", "source_size", F.least(F.col("_most").cast("double"), F.coalesce(final * F.col("_weight"), F.col("_most").cast("double"))).alias("target"))


def _rate(multiplier, size, mean):
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(F.lit(60.0), multiplier * size / mean)))


def balanced_multipliers(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve the dual for every source at once; returns ``source, target, mean, multiplier``.

    ``counts`` has ``source, size, n``. Newton steps stay inside the interval that is known
    to hold the solution, and halve it where they would leave it.
    """
    state = targets.join(counts.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean")).withColumnRenamed("source", "_s"),
                         F.col("source").eqNullSafe(F.col("_s"))).drop("_s").filter("source_size > 0").select(
        "source", "source_size", "target", "mean", F.lit(0.0).alias("multiplier"), F.lit(-1e4).alias("_low"), F.lit(1e4).alias("_high"))
    state = stored(state, "multipliers")
    for _ in range(MAX_STEPS):
        rate = _rate(F.col("multiplier"), F.col("size"), F.col("mean"))
        sums = (counts.withColumnRenamed("source", "_s").join(state, F.col("source").eqNullSafe(F.col("_s")))
                .groupBy("source").agg(
                    F.max("source_size").alias("source_size"), F.max("target").alias("target"), F.max("mean").alias("mean"),
                    F.max("multiplier").alias("_x"), F.max("_low").alias("_low"), F.max("_high").alias("_high"),
                    F.sum(F.col("n") * F.col("size") * rate).alias("_taken"),
                    F.sum(F.when(rate < MOST_COPIES, F.col("n") * F.col("size") * F.col("size") / F.col("mean") * rate).otherwise(0.0)).alias("_slope")))
        low = F.when(F.col("_taken") < F.col("target"), F.col("_x")).otherwise(F.col("_low"))
        high = F.when(F.col("_taken") > F.col("target"), F.col("_x")).otherwise(F.col("_high"))
        newton = F.col("_x") + (F.col("target") - F.col("_taken")) / F.when(F.col("_slope") > 0, F.col("_slope"))
        done = F.abs(F.col("_taken") - F.col("target")) <= TOLERANCE * F.col("source_size")
        step = F.when(done, F.col("_x")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = stored(sums.select("source", "source_size", "target", "mean", step.alias("multiplier"), low.alias("_low"), high.alias("_high"), done.alias("_done")), "multipliers")
        if not state.filter("not _done").limit(1).count():
            break
        state = state.drop("_done")
    return state.select("source", "target", "mean", "multiplier")


def _rounded(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for one group: the largest documents first, each closing the gap so far."""
    rows = group.sort_values(["size", "_order"], ascending=[False, True], kind="stable")
    copies, gap = np.zeros(len(rows), np.int64), 0.0
    for at, (size, rate) in enumerate(zip(rows["size"].tolist(), rows["rate"].tolist())):
        low = int(rate)
        gap += size * (rate - low)
        if rate > low and size and gap >= size / 2:
            low, gap = low + 1, gap - size
        copies[at] = low
    return rows.assign(copies=copies).drop(columns=["_group", "_order"])


def mix_sources(docs: DataFrame, text_column: str = "text", source_column: str = "source", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns the ``keep`` columns, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``rate`` and ``copies`` (0 to 2). Documents without words get no copies. The result
    depends on the rows alone, not on their order or partitions.
    """
    rows = stored(docs.select(*keep, F.col(source_column).alias("source"), word_count(text_column).alias("size")), "sizes")
    counts = rows.groupBy("source", "size").agg(F.count("*").alias("n"))
    sources = stored(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("_docs")), "sources")
    targets = stored(source_targets(sources.drop("_docs")), "targets")
    solved = balanced_multipliers(stored(counts, "size-counts"), targets)
    plan = targets.join(sources.select(F.col("source").alias("_a"), "_docs"), F.col("source").eqNullSafe(F.col("_a"))).join(
        solved.select(F.col("source").alias("_b"), "mean", "multiplier"), F.col("source").eqNullSafe(F.col("_b")), "left").drop("_a", "_b")
    rated = rows.withColumnRenamed("source", "_s").join(plan, F.col("source").eqNullSafe(F.col("_s"))).withColumn(
        "rate", F.when((F.col("size") == 0) | F.col("mean").isNull(), 0.0).otherwise(_rate(F.col("multiplier"), F.col("size"), F.col("mean"))))
    order = F.xxhash64(*keep, "size")
    grouped = rated.select(*keep, "source", "size", "source_size", "target", "rate", order.alias("_order"),
                           F.pmod(order, F.ceil(F.col("_docs") / GROUP_DOCS)).alias("_group"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in grouped.drop("_order", "_group").schema.fields)
    return grouped.groupBy("source", "_group").applyInPandas(_rounded, f"{schema}, copies long")
