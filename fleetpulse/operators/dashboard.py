"""Dashboard rows: the newest completed window of every vehicle as formatted text cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import shortest_text
from ..functions.time import format_local
from .documents import latest_revisions

ZONE = "Europe/Rome"
ALARM_WORD = "!!! ALLARME !!!"
NO_ALARM_WORD = "Falso"

REQUIRED = ["license_plate", "window_start", "window_end", "avg_tyre_press", "count_engine_stat",
            "count_brake_stat", "alarm_tyre_press", "alarm_engine_stat", "alarm_brake_stat"]


def _alarm_word(c: Column) -> Column:
    return F.when(c, F.lit(ALARM_WORD)).otherwise(F.lit(NO_ALARM_WORD))


def dashboard_cells(zone: str = ZONE) -> dict[str, Column]:
    """The eleven text cells of a summary row; all blank when a required field is missing."""
    complete = F.lit(True)
    for c in REQUIRED:
        complete = complete & F.col(c).isNotNull()
    cells = {
        "plate": F.col("license_plate"),
        "window_start": format_local("window_start", zone),
        "window_end": format_local("window_end", zone),
        "tyre_pressure": F.concat(shortest_text("avg_tyre_press"), F.lit(" bar")),
        "engine_count": F.col("count_engine_stat").cast("string"),
        "brake_count": F.col("count_brake_stat").cast("string"),
        "battery_temp": F.coalesce(F.concat(shortest_text("avg_battery_temp"), F.lit(" °C")), F.lit("")),
        "tyre_alarm": _alarm_word(F.col("alarm_tyre_press")),
        "engine_alarm": _alarm_word(F.col("alarm_engine_stat")),
        "brake_alarm": _alarm_word(F.col("alarm_brake_stat")),
        "battery_alarm": F.when(F.col("alarm_battery_temp").isNull(), F.lit("")).otherwise(
            _alarm_word(F.col("alarm_battery_temp"))),
    }
    return {k: F.when(complete, v).otherwise(F.lit("")) for k, v in cells.items()}


def dashboard_rows(summaries: DataFrame, zone: str = ZONE) -> DataFrame:
    cells = dashboard_cells(zone)
    return summaries.select("partition", "offset", *[v.alias(k) for k, v in cells.items()])


def latest_completed_window(summaries: DataFrame) -> DataFrame:
    """One-row table with the largest window_end that some summary has passed.

    That is the second largest distinct window_end: a distributed top-2,
    then a one-row aggregate.
    """
    top2 = summaries.select("window_end").distinct().orderBy(F.col("window_end").desc()).limit(2)
    return top2.agg(F.when(F.count(F.lit(1)) == 2, F.min("window_end")).alias("chosen_end"))


def fleet_snapshot(summaries: DataFrame) -> DataFrame:
    """Every plate's newest revision at the most recent completed window."""
    s = summaries.filter(F.col("license_plate").isNotNull() & F.col("window_end").isNotNull())
    chosen = latest_completed_window(s)
    at = s.join(F.broadcast(chosen), F.col("window_end") == F.col("chosen_end")).drop("chosen_end")
    return latest_revisions(at, ["license_plate"]).select(*SNAPSHOT_COLUMNS)


SNAPSHOT_COLUMNS = ["license_plate", "window_start", "window_end", "type", "avg_tyre_press", "count_engine_stat",
                    "count_brake_stat", "avg_battery_temp", "alarm_tyre_press", "alarm_engine_stat",
                    "alarm_brake_stat", "alarm_battery_temp"]


LIVE_COLUMNS = ["plate", "type", "window_start", "window_end", "tyre_pressure", "tyre_alarm", "engine_count",
                "engine_alarm", "brake_count", "brake_alarm", "battery_temp", "battery_alarm"]


def live_dashboard(summaries: DataFrame, zone: str = ZONE) -> DataFrame:
    """The snapshot formatted as the dashboard's text rows."""
    s = summaries.filter(F.col("window_end").isNotNull())
    chosen = latest_completed_window(s)
    at = s.join(F.broadcast(chosen), F.col("window_end") == F.col("chosen_end")).drop("chosen_end")
    snap = latest_revisions(at, ["license_plate"])
    cells = dashboard_cells(zone)
    return snap.select(*[cells[c].alias(c) if c != "type" else F.col("type") for c in LIVE_COLUMNS])
