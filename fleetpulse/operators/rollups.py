"""Roll-ups of readings, alarm thresholds tried on past windows, and hourly training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import UNIT
from ..functions.status import CRITICAL
from ..functions.time import epoch_ms, local_day
from .health import health_partials
from .ordered import HOUR_MS
from .readings import CM, battery_temperature

MINUTE_MS = 60_000
DAY_HOURS = 24


def _metrics() -> dict[str, Column]:
    cm = F.col(CM)
    return {
        "speed": cm["speed"], "tyre_pressure": cm["tyre_pressure"], "num_psg": cm["num_psg"],
        "temperature": cm["environmental"]["temperature"], "humidity": cm["environmental"]["humidity"],
        "battery_level": F.when(cm["hybrid"].isNotNull(), cm["hybrid"]["battery_level"]).otherwise(cm["electric"]["battery_level"]),
        "battery_temperature": battery_temperature(),
        "fuel_level": F.when(cm["termic"].isNotNull(), cm["termic"]["fuel_level"]).otherwise(cm["hybrid"]["fuel_level"]),
    }


def minute_sums(telemetry: DataFrame) -> DataFrame:
    """Number, sum, least and largest value of every metric per plate and UTC minute; they can be merged further."""
    metrics = _metrics()
    minute = epoch_ms("timestamp")
    rows = telemetry.filter(F.col("timestamp").isNotNull()).select(
        "license_plate", (minute - F.pmod(minute, F.lit(MINUTE_MS))).alias("bucket_ms"), *(v.cast("double").alias(k) for k, v in metrics.items()))
    wide = rows.groupBy("license_plate", "bucket_ms").agg(*(
        f(k).alias(f"{k}_{name}") for k in metrics for name, f in (("n", F.count), ("sum", F.sum), ("min", F.min), ("max", F.max))))
    parts = F.array(*(F.struct(F.lit(k).alias("metric"), F.col(f"{k}_n").alias("readings"), F.col(f"{k}_sum").alias("total"),
                               F.col(f"{k}_min").alias("min_value"), F.col(f"{k}_max").alias("max_value")) for k in metrics))
    return wide.select("license_plate", "bucket_ms", F.inline(parts)).filter("readings > 0")


def merged_sums(sums: DataFrame, bucket_ms: Column) -> DataFrame:
    """Merge finer sums into the buckets that start at ``bucket_ms``."""
    return sums.groupBy("license_plate", bucket_ms.alias("bucket_ms"), "metric").agg(
        F.sum("readings").alias("readings"), F.sum("total").alias("total"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))


def hour_start() -> Column:
    return F.col("bucket_ms") - F.pmod("bucket_ms", F.lit(HOUR_MS))


def local_day_start(zone: str) -> Column:
    """First instant of the local calendar day, so that days of a clock change have 23 or 25 hours."""
    day = local_day("bucket_ms", zone)
    midnight = F.make_timestamp_ltz(F.year(day), F.month(day), F.day(day), F.lit(0), F.lit(0), F.lit(0), F.lit(zone))
    return F.unix_millis(midnight)


def rollup_rows(sums: DataFrame, resolution: str) -> DataFrame:
    return sums.select("license_plate", F.lit(resolution).alias("resolution"), F.timestamp_millis("bucket_ms").alias("bucket_start"), "metric",
                       "readings", "min_value", (F.col("total") / F.col("readings")).alias("mean_value"), "max_value")


def threshold_sweep(readings: DataFrame) -> DataFrame:
    """Health windows and vehicles that each possible alarm threshold would flag.

    A window is reduced to the last step of the scale that still flags it. Windows per step,
    added up along the scale, give the flagged windows; the same for each vehicle's most
    extreme window gives the flagged vehicles. No window meets a threshold.
    """
    windows = health_partials(readings)
    tenth = UNIT // 10

    def reached(total: str, n: str, unit: int, up: bool) -> Column:
        """Mean in whole steps of ``unit``, rounded away from the flagged side."""
        size = F.greatest(F.col(n), F.lit(1)) * unit
        down = (F.col(total) - F.pmod(F.col(total), size)) / size
        exact = F.pmod(F.col(total), size) == 0
        step = F.when(exact | F.lit(not up), down).otherwise(down + 1)
        return F.when(F.col(n) > 0, F.greatest(F.least(step, F.lit(1e15)), F.lit(-1e15))).cast("long")

    steps = F.array(*(F.struct(F.lit(kind).alias("alarm_kind"), step.alias("step")) for kind, step in {
        "tyre": -reached("tyre_sum", "tyre_n", tenth, True),        # the lower the mean, the more thresholds flag it
        "battery": F.when(F.col("type") != "termic", reached("battery_sum", "battery_n", UNIT, False)),
        "engine": F.col("count_engine_stat"), "brake": F.col("count_brake_stat")}.items()))
    per_plate = windows.select("license_plate", F.inline(steps)).filter("step is not null").groupBy("alarm_kind", "license_plate", "step").agg(F.count("*").alias("n"))
    top = per_plate.groupBy("alarm_kind", "license_plate").agg(F.max("step").alias("step"))
    found = per_plate.groupBy("alarm_kind", "step").agg(F.sum("n").alias("windows"), F.lit(0).alias("vehicles")).unionByName(
        top.groupBy("alarm_kind", "step").agg(F.lit(0).alias("windows"), F.count("*").alias("vehicles")))
    most = {r[0]: r[1] for r in top.filter("alarm_kind in ('engine', 'brake')").groupBy("alarm_kind").agg(F.max("step")).collect()}
    scale = [("tyre", -t) for t in range(11, 45)] + [("battery", t) for t in range(6, 55)] + [
        (kind, t) for kind in ("engine", "brake") for t in range(1, (most.get(kind) or 0) + 1)]
    tried = readings.sparkSession.createDataFrame(scale, "alarm_kind string, step long").withColumns(
        {"windows": F.lit(0), "vehicles": F.lit(0), "tried": F.lit(True)})
    all_steps = found.withColumn("tried", F.lit(False)).unionByName(tried).groupBy("alarm_kind", "step").agg(
        F.sum("windows").alias("windows"), F.sum("vehicles").alias("vehicles"), F.max("tried").alias("tried"))
    beyond = Window.partitionBy("alarm_kind").orderBy(F.desc("step"))      # one row for each step of the scale
    threshold = F.when(F.col("alarm_kind") == "tyre", -F.col("step") / 10).otherwise(F.col("step"))
    return all_steps.withColumns({c: F.sum(c).over(beyond) for c in ("windows", "vehicles")}).filter("tried").select(
        "alarm_kind", threshold.cast("decimal(10,1)").alias("threshold"), "windows", "vehicles")


def engine_alarm_dataset(telemetry: DataFrame, alarms: DataFrame, ahead_hours: int = DAY_HOURS) -> DataFrame:
    """Features of every vehicle hour, labelled with whether an engine alarm follows in time.

    An alarm labels the ``ahead_hours`` hours that end before it, so alarms and hours meet in
    an equality join. Hours whose time ahead ends after the last reading, without an alarm so
    far, have an unknown label (null).
    """
    cm = F.col(CM)
    ms = epoch_ms("timestamp")
    readings = telemetry.filter(F.col("timestamp").isNotNull()).select(
        "seq", "license_plate", ms.alias("event_ms"), cm["speed"].alias("speed"), cm["tyre_pressure"].alias("tyre"), cm["engine_status"].alias("engine"),
        cm["brake_status"].alias("brake"), battery_temperature().alias("battery")).dropDuplicates(["seq"])
    hours = readings.groupBy("license_plate", (F.col("event_ms") - F.pmod("event_ms", F.lit(HOUR_MS))).alias("hour_ms")).agg(
        F.count("*").alias("readings"), F.avg("speed").alias("avg_speed"), F.min("tyre").alias("min_tyre_pressure"),
        F.count_if(F.col("engine").isin(CRITICAL)).alias("critical_engine"), F.count_if(F.col("brake").isin(CRITICAL)).alias("critical_brake"),
        F.max("battery").alias("max_battery_temp"))
    fired = alarms.filter("type = 'enginelight'").select("license_plate", (ms - F.pmod(ms, F.lit(HOUR_MS))).alias("_at")).distinct()
    labelled = fired.select("license_plate", F.explode(F.sequence(F.lit(1), F.lit(ahead_hours))).alias("_back"), "_at").select(
        "license_plate", (F.col("_at") - F.col("_back") * HOUR_MS).alias("hour_ms"), F.lit(True).alias("follows")).distinct()
    last = telemetry.agg(F.max(ms)).first()[0]
    known = F.col("hour_ms") + (ahead_hours + 1) * HOUR_MS <= F.lit(last)
    return hours.join(labelled, ["license_plate", "hour_ms"], "left").select(
        "license_plate", F.timestamp_millis("hour_ms").alias("hour"), "readings", "avg_speed", "min_tyre_pressure", "critical_engine", "critical_brake",
        "max_battery_temp", F.when(F.col("follows"), F.lit(True)).when(known, F.lit(False)).alias("label"))
