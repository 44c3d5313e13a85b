"""Sliding event-time windows on epoch milliseconds.

Windows are epoch-aligned and half-open: a reading at ``e`` lies in every
window ``[s, s + size)`` with ``s`` a multiple of ``slide``. Expanding each
reading into its windows is a narrow ``Generate`` step. ``expand_together``
first brings the readings of a key and hour into one task, so that the
per-window aggregate needs no second shuffle and the windows themselves are never
shuffled. The number of tasks follows the number of windows, which bounds those
that a task holds; a key that sends a large share of all rows still spreads over the hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 150_000     # readings that one task takes
ROW_WINDOWS = 2         # windows that take a task's memory like one reading
DIRECT_TASKS = 200      # up to so many, Spark writes rows straight to them; for more, a task first holds all it has read
PERIOD_MS = 3_600_000


def tasks_for(df: DataFrame, share: int = 1, windows: int = ROW_WINDOWS) -> int:
    """Number of tasks for all rows, or one of ``share`` equal parts, that bounds the rows of each however many there are.

    Where every row is expanded into ``windows`` windows, it bounds the windows of a task.
    """
    needed = -(-df.count() * windows // (share * TASK_ROWS * ROW_WINDOWS))
    return max(needed, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def windows_per_row(size_ms: int, slide_ms: int) -> int:
    return -(-size_ms // slide_ms)


def last_window_start(ms, slide_ms: int) -> Column:
    """Start of the newest window holding ``ms`` (floor to the slide)."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return ms - F.pmod(ms, F.lit(slide_ms))


def expand_windows(df: DataFrame, ms_col: str, size_ms: int, slide_ms: int,
                   start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per reading and window holding it, with window bounds in ms."""
    n = windows_per_row(size_ms, slide_ms)
    ms = F.col(ms_col)
    base = last_window_start(ms, slide_ms)
    out = (
        df.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
        .withColumn(start, base - F.col("_k").cast("long") * slide_ms)
        .drop("_k")
    )
    if size_ms % slide_ms:
        out = out.filter(F.col(start) + size_ms > ms)
    return out.withColumn(end, F.col(start) + F.lit(size_ms))


def expand_together(df: DataFrame, key: str, ms_col: str, size_ms: int, slide_ms: int) -> DataFrame:
    """``expand_windows`` with all rows of a window in one task.

    ``period`` is the hour in which a window starts. Spark aggregates by ``key``, window and
    ``period`` without another shuffle. A row near the start of an hour goes to both hours.
    Rows that go to many tasks are first dealt out evenly, so that none sends off a whole large file from memory.
    """
    newest, windows = last_window_start(ms_col, slide_ms), windows_per_row(size_ms, slide_ms)
    oldest = newest - (windows - 1) * slide_ms
    hours = F.sequence(last_window_start(oldest, PERIOD_MS), last_window_start(newest, PERIOD_MS), F.lit(PERIOD_MS).cast("long"))
    tasks = tasks_for(df, windows=max(windows, ROW_WINDOWS))
    if tasks > DIRECT_TASKS:
        df = df.repartition(DIRECT_TASKS, key, last_window_start(ms_col, PERIOD_MS))
    placed = df.select("*", F.explode_outer(hours).alias("period")).repartition(tasks, key, "period")
    return expand_windows(placed, ms_col, size_ms, slide_ms).filter(
        F.col("period").eqNullSafe(last_window_start("window_start", PERIOD_MS)))
