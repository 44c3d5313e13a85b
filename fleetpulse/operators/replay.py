"""The dashboard replayed frame by frame from recorded summaries.

A window is complete once a summary of a later window follows its own first one. To find that
summary without comparing windows with all summaries, arrival times form a tree: seconds,
spans of 100 seconds, spans of 100 of those, and so on, each with the latest window end that
arrived in it. The search climbs until a later span of the same parent has a larger window
end, then goes down to the first row that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import is_json_object, payload_text
from ..schemas import SUMMARY_PAYLOAD
from .dashboard import ZONE, dashboard_cells
from .documents import typed_summary

FAN = 100
LEVELS = 5      # spans of 100^5 seconds, some 300 years


def replayed_summaries(records: DataFrame) -> DataFrame:
    """Summaries with a plate and a window end, each with its place in order of arrival; others are left out."""
    text = records.withColumn("value_text", payload_text("value")).filter(is_json_object("value_text"))
    parsed = text.select(F.struct(F.unix_micros("timestamp").alias("at"), "offset").alias("place"), "timestamp", *typed_summary("value_text"))
    return parsed.filter("license_plate is not null and window_end is not null")


def _span(place: str, level: int) -> Column:
    return F.floor(F.col(place)["at"] / (1_000_000 * FAN**level))


def completed_windows(summaries: DataFrame) -> DataFrame:
    """``window_end`` and ``done``, the place of the summary that completes it; windows that none completes are left out."""
    rows = summaries.select("place", F.col("window_end").alias("later"))
    open_ = summaries.groupBy("window_end").agg(F.min("place").alias("first"))

    def spans(level: int) -> DataFrame:
        return rows.groupBy(_span("place", level).alias("span")).agg(F.max("later").alias("later"))

    same = open_.join(rows, _span("first", 0) == _span("place", 0))
    done = same.filter("place > first and later > window_end").groupBy("window_end").agg(F.min("place").alias("done"))
    open_ = open_.join(done, "window_end", "left_anti")
    found = []
    for level in range(LEVELS):
        near = open_.join(spans(level), F.floor(_span("first", level) / FAN) == F.floor(F.col("span") / FAN))
        found.append(near.filter((F.col("span") > _span("first", level)) & (F.col("later") > F.col("window_end"))).groupBy("window_end").agg(F.min("span").alias("at_span")))
        open_ = open_.join(found[-1], "window_end", "left_anti")
    below = found.pop()
    while found:
        level = len(found) - 1
        inside = below.join(spans(level), F.col("at_span") == F.floor(F.col("span") / FAN)).filter("later > window_end")
        below = inside.groupBy("window_end").agg(F.min("span").alias("at_span")).unionByName(found.pop())
    last = below.join(rows, F.col("at_span") == _span("place", 0)).filter("later > window_end").groupBy("window_end").agg(F.min("place").alias("done"))
    return done.unionByName(last)


def dashboard_frames(summaries: DataFrame, zone: str = ZONE) -> DataFrame:
    """What the dashboard showed for each completed window: one row per frame and plate.

    A frame is drawn once, from the newest summary of each plate that had arrived by then.
    """
    in_order = Window.orderBy("done", "window_end")        # one row for each window end
    frames = completed_windows(summaries).select(F.col("window_end").alias("_end"), "done", F.row_number().over(in_order).cast("long").alias("frame"))
    shown = summaries.join(frames, (F.col("window_end") == F.col("_end")) & (F.col("place") < F.col("done")))
    columns = [f.name for f in SUMMARY_PAYLOAD.fields if f.name != "license_plate"]
    newest = shown.groupBy("frame", "done", "license_plate").agg(F.max_by(F.struct(*columns), "place").alias("r")).select(
        "frame", "done", "license_plate", *(F.col("r")[c].alias(c) for c in columns))
    return newest.select("frame", F.timestamp_micros(F.col("done")["at"]).alias("shown_at"), "license_plate", *(c.alias(k) for k, c in dashboard_cells(zone).items()))
