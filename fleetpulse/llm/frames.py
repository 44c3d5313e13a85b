"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetpulse.session import run_folder

SLICE_BYTES = 8_000_000


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs its running tasks only.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and (batch.num_rows > rows or batch.nbytes > SLICE_BYTES):
        half = batch.num_rows // 2
        yield from _slices(batch.slice(0, half), rows)
        yield from _slices(batch.slice(half), rows)
    else:
        yield batch


def map_slices(frame: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
               rows: int = 1000, done: Callable[[], None] | None = None) -> DataFrame:
    """Apply ``work`` to slices of at most ``rows`` rows and 8 MB, or one longer row, which bounds a Python worker's memory.

    ``done`` is called after the last slice of a task.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, rows):
                if part.num_rows:
                    yield work(part)
        if done:
            done()

    return frame.mapInArrow(run, schema)


def shared_bytes(spark: SparkSession, path: str):
    """Broadcast a small model file, so that executors need no copy on their own disks."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
