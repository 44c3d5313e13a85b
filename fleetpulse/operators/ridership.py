"""Where and when passengers get on and off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import HOUR_MS, epoch_ms, local_ms
from .quality import RANGES
from .readings import CM
from .trips import in_service_area, with_pieces, with_trips

GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"
SIDE_BITS = 15      # six characters of five bits, shared by both coordinates


def map_cell(latitude: Column, longitude: Column) -> Column:
    """Number of the geohash cell of six characters: the longitude's step above that of the latitude."""
    steps = 1 << SIDE_BITS
    row = F.floor((latitude + 90) / 180 * steps)
    column = F.floor((longitude + 180) / 360 * steps)
    return F.shiftleft(column, SIDE_BITS) + row


def geohash(cell: Column) -> Column:
    """The six characters of a cell; bits of longitude and latitude take turns, longitude first."""
    characters = []
    for at in range(0, 2 * SIDE_BITS, 5):
        code = F.lit(0)
        for bit in range(at, at + 5):
            down = SIDE_BITS - 1 - bit // 2 + (0 if bit % 2 else SIDE_BITS)
            code = code * 2 + F.shiftright(cell, down).bitwiseAND(1)
        characters.append(F.substr(F.lit(GEOHASH_DIGITS), (code + 1).cast("int"), F.lit(1)))
    return F.concat(*characters)


def ridership_map(telemetry: DataFrame, zone: str) -> DataFrame:
    """Boardings and alightings per map area and local hour of day.

    A rise of the passenger count within a trip is that many boardings, a fall that many
    alightings, at the place and time of the later reading. Counts outside the valid range are
    skipped; places outside the service area share the null area. Steps within an hour are
    counted where the hour is, those between pieces of a trip from one row per piece.
    """
    cm = F.col(CM)
    gps = cm["gps"]
    ms = epoch_ms("timestamp")
    valid = cm["num_psg"].between(*RANGES["num_psg"])
    readings = telemetry.filter(F.col("timestamp").isNotNull()).select(
        "license_plate", ms.alias("event_ms"), "seq", F.when(valid, F.struct(
            cm["num_psg"].alias("riders"), F.when(in_service_area(gps), map_cell(gps["latitude"], gps["longitude"])).alias("cell"),
            F.pmod(F.floor(local_ms(ms, zone) / HOUR_MS), F.lit(24)).cast("int").alias("hour_of_day"))).alias("count"))
    earlier = Window.partitionBy("license_plate", "hour", "piece").orderBy("event_ms", "seq").rowsBetween(Window.unboundedPreceding, -1)
    steps = with_pieces(readings).withColumn("before", F.last("count", ignorenulls=True).over(earlier)["riders"])
    place = F.when(F.col("count").isNotNull(), F.struct("event_ms", "seq"))
    pieces = steps.groupBy("license_plate", "hour", "piece").agg(
        F.min("event_ms").alias("start"), F.max("event_ms").alias("end"), F.min_by("count", place).alias("count"), F.max_by("count", place).alias("last"))
    piece_before = Window.partitionBy("license_plate", "trip").orderBy("start", "piece").rowsBetween(Window.unboundedPreceding, -1)
    joints = with_trips(pieces).withColumn("before", F.last("last", ignorenulls=True).over(piece_before)["riders"])
    change = F.col("count.riders") - F.col("before")

    def moved(rows: DataFrame) -> DataFrame:
        return rows.filter(change != 0).groupBy("count.cell", "count.hour_of_day").agg(
            F.sum(F.greatest(change, F.lit(0))).alias("boardings"), F.sum(F.greatest(-change, F.lit(0))).alias("alightings"))

    total = moved(steps).unionByName(moved(joints)).groupBy("cell", "hour_of_day").agg(
        F.sum("boardings").alias("boardings"), F.sum("alightings").alias("alightings"))
    return total.select(geohash(F.col("cell")).alias("area"), F.col("hour_of_day").alias("hour"), "boardings", "alightings")
