"""Per-vehicle sliding-window health summaries and their alarms.

The flagship summary gives, for every plate and 60 s window sliding every
5 s: the mean tyre pressure, the number of critical engine and brake status
readings, the mean battery temperature of hybrid and electric readings, the
powertrain of the window's last reading and four threshold alarms.

All means are exact: values are summed as integer micro-units (see
``functions.numbers``), so the result does not depend on how Spark splits the
rows, and the alarms compare the exact, unrounded mean with the threshold.
The whole summary is one ``groupBy(plate, window)`` aggregate over readings
shuffled by plate and hour (see ``operators.windows``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import HEALTH_WINDOW, PROFILE_ALERTS, PROFILE_WINDOW, HealthThresholds, WindowSpec
from ..functions.numbers import exact_mean, rounded_mean, threshold_units, to_units
from ..functions.status import CRITICAL, PROFILE_CRITICAL
from .windows import expand_together, expand_windows

KEYS = ["license_plate", "window_start", "window_end"]

SUMMARY_COLUMNS = [
    "license_plate", "type", "window_start", "window_end", "avg_tyre_press",
    "count_engine_stat", "count_brake_stat", "alarm_tyre_press", "alarm_engine_stat",
    "alarm_brake_stat", "avg_battery_temp", "alarm_battery_temp",
]

ALARM_KINDS = [
    ("tyre", "alarm_tyre_press"),
    ("engine", "alarm_engine_stat"),
    ("brake", "alarm_brake_stat"),
    ("battery", "alarm_battery_temp"),
]


def _per_window(readings: DataFrame, window: WindowSpec, aggregates: list[Column], min_end: str | None = None) -> DataFrame:
    """Aggregate readings by plate and window; with ``min_end`` they are one batch of a stream, which is small."""
    if min_end is None:
        w = expand_together(readings, "license_plate", "event_ms", window.size_ms, window.slide_ms)
        return w.groupBy(*KEYS, "period").agg(*aggregates).drop("period")
    w = expand_windows(readings, "event_ms", window.size_ms, window.slide_ms)
    return w.filter(F.col(min_end).isNull() | (F.col("window_end") > F.col(min_end))).groupBy(*KEYS).agg(*aggregates)


TYPES = ["termic", "hybrid", "electric"]
_SEQ_SPAN = 10 ** 20
_TIME_SPAN = 9 * 10 ** 16


def last_reading_key() -> Column:
    """One decimal that orders readings by (event_ms, seq) and carries the powertrain code.

    ``event_ms * 10^21 + seq * 10 + code``: a plain ``max`` of it finds the
    last reading, and keeps the aggregate hash-based (a fixed-width buffer),
    where ``max_by`` over a struct would force a sort-based aggregate.
    Requires 0 <= seq < 10^20. Times of 17 digits and more, which only broken
    clocks send, keep the part that orders readings within a window.
    """
    code = F.array_position(F.array(*[F.lit(t) for t in TYPES]), F.col("type")) - 1
    dec = "decimal(38,0)"
    ms = F.when(F.abs("event_ms") < _TIME_SPAN, F.col("event_ms")).otherwise(F.pmod("event_ms", F.lit(_TIME_SPAN)))
    return (ms.cast(dec) * F.lit(Decimal(_SEQ_SPAN * 10)).cast(dec)
            + F.coalesce(F.col("seq"), F.lit(0)).cast(dec) * F.lit(10).cast(dec) + code.cast(dec)).cast(dec)


def type_of_key(key: Column) -> Column:
    """Powertrain of the reading a ``last_reading_key`` belongs to."""
    code = F.pmod(key, F.lit(10).cast("decimal(38,0)")).cast("int")
    return F.element_at(F.array(*[F.lit(t) for t in TYPES]), code + 1)


def health_inputs(critical: list[str] = CRITICAL) -> list:
    """Per-reading columns the health aggregate consumes."""
    return [
        "license_plate", last_reading_key().alias("last_key"),
        to_units("tyre_pressure").alias("tyre_u"),
        F.col("engine_status").isin(critical).alias("engine_crit"),
        F.col("brake_status").isin(critical).alias("brake_crit"),
        F.when(F.col("has_battery"), to_units("battery_temperature")).alias("battery_u"),
    ]


def health_aggregates() -> list:
    """Exact, mergeable per-window aggregates (sums, counts and the last reading's type)."""
    return [
        F.sum("tyre_u").alias("tyre_sum"),
        F.count("tyre_u").alias("tyre_n"),
        F.count_if("engine_crit").alias("count_engine_stat"),
        F.count_if("brake_crit").alias("count_brake_stat"),
        F.sum("battery_u").alias("battery_sum"),
        F.count("battery_u").alias("battery_n"),
        F.max("last_key").alias("last_key"),
    ]


def health_sums(readings: DataFrame, window: WindowSpec = HEALTH_WINDOW,
                critical: list[str] = CRITICAL, min_end: str | None = None) -> DataFrame:
    """Exact sums and counts per window; those of several inputs can be merged.

    ``readings`` has the columns of ``readings.health_readings``. When
    ``min_end`` names a column, a reading only counts in windows that end
    after that column's value (null: every window); the lateness-aware jobs
    use it to drop readings that arrive after their window was closed.
    """
    cols = ["event_ms", *health_inputs(critical)]
    if min_end is not None:
        cols.append(min_end)
    return _per_window(readings.select(*cols), window, health_aggregates(), min_end)


def health_partials(readings: DataFrame, window: WindowSpec = HEALTH_WINDOW,
                    critical: list[str] = CRITICAL, min_end: str | None = None) -> DataFrame:
    """``health_sums`` with the last reading's powertrain, from which the summary is finished."""
    return with_type(health_sums(readings, window, critical, min_end))


def with_type(partials: DataFrame) -> DataFrame:
    """Decode the last reading's powertrain from the aggregated key."""
    return partials.withColumn("type", type_of_key(F.col("last_key"))).drop("last_key")


def _flags(p: DataFrame, t: HealthThresholds) -> DataFrame:
    termic = F.col("type") == "termic"
    return (
        p.withColumn("alarm_tyre_press",
                     F.coalesce(F.col("tyre_sum") <= F.col("tyre_n") * threshold_units(t.tyre), F.lit(False)))
        .withColumn("alarm_engine_stat", F.col("count_engine_stat") >= t.engine)
        .withColumn("alarm_brake_stat", F.col("count_brake_stat") >= t.brake)
        .withColumn("alarm_battery_temp",
                    F.when(~termic, F.coalesce(
                        F.col("battery_sum") >= F.col("battery_n") * threshold_units(t.battery), F.lit(False))))
    )


def finish_summary(partials: DataFrame, thresholds: HealthThresholds = HealthThresholds(),
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Means rounded half up to 4 decimals, and the four alarms, from ``health_partials``; ``keep`` names columns to pass on."""
    termic = F.col("type") == "termic"
    out = _flags(partials, thresholds)
    out = out.withColumn("avg_tyre_press", rounded_mean("tyre_sum", "tyre_n")).withColumn(
        "avg_battery_temp", F.when(~termic, rounded_mean("battery_sum", "battery_n")))
    return out.select(*SUMMARY_COLUMNS, *keep)


def vehicle_health(readings: DataFrame, thresholds: HealthThresholds = HealthThresholds(),
                   window: WindowSpec = HEALTH_WINDOW, min_end: str | None = None) -> DataFrame:
    """The flagship health summary, one row per plate and window holding a reading."""
    return finish_summary(health_partials(readings, window, CRITICAL, min_end), thresholds)


def flag_alarms(readings: DataFrame, thresholds: HealthThresholds = HealthThresholds(),
                window: WindowSpec = HEALTH_WINDOW) -> DataFrame:
    """The four alarm flags of each health window."""
    flagged = _flags(health_partials(readings, window), thresholds)
    return flagged.select("license_plate", "window_start", "alarm_tyre_press", "alarm_engine_stat",
                          "alarm_brake_stat", "alarm_battery_temp")


def avg_tyre_pressure(readings: DataFrame, window: WindowSpec = HEALTH_WINDOW) -> DataFrame:
    """Mean tyre pressure (4 decimals) per plate and window holding a reading."""
    r = readings.select("license_plate", "event_ms", to_units("tyre_pressure").alias("u"))
    agg = _per_window(r, window, [F.sum("u").alias("s"), F.count("u").alias("n")])
    return agg.select(*KEYS, rounded_mean("s", "n").alias("avg_tyre_press"))


def critical_status_counts(readings: DataFrame, window: WindowSpec = HEALTH_WINDOW,
                           critical: list[str] = CRITICAL) -> DataFrame:
    """Critical engine and brake readings per plate and window."""
    r = readings.select("license_plate", "event_ms",
                        F.col("engine_status").isin(critical).alias("e"),
                        F.col("brake_status").isin(critical).alias("b"))
    return _per_window(r, window, [F.count_if("e").alias("count_engine_stat"), F.count_if("b").alias("count_brake_stat")])


def avg_battery_temp(readings: DataFrame, window: WindowSpec = HEALTH_WINDOW) -> DataFrame:
    """Mean battery temperature over hybrid and electric readings, per window holding one."""
    r = readings.filter(F.col("has_battery")).select(
        "license_plate", "event_ms", to_units("battery_temperature").alias("u"))
    agg = _per_window(r, window, [F.sum("u").alias("s"), F.count("u").alias("n")])
    return agg.select(*KEYS, rounded_mean("s", "n").alias("avg_battery_temp"))


def avg_speed(readings: DataFrame, window: WindowSpec = PROFILE_WINDOW) -> DataFrame:
    """Unrounded mean of non-null speeds per plate and window holding one."""
    r = readings.filter(F.col("speed").isNotNull()).select(
        "license_plate", "event_ms", to_units("speed").alias("u"))
    agg = _per_window(r, window, [F.sum("u").alias("s"), F.count("u").alias("n")])
    return agg.select(*KEYS, exact_mean("s", "n").alias("avg_speed"))


def sliding_count(df: DataFrame, key: str, ms_col: str, window: WindowSpec) -> DataFrame:
    """Rows per key and sliding window; empty windows give no row."""
    w = expand_together(df.select(key, ms_col), key, ms_col, window.size_ms, window.slide_ms)
    return w.groupBy(key, "window_start", "window_end", "period").agg(F.count(F.lit(1)).alias("count")).drop("period")


PROFILE_COLUMNS = ["license_plate", "window_start", "window_end", "avg_speed", "avg_tyre_press",
                   "count_engine_stat", "count_brake_stat", "avg_battery_temp"]


def profile_sums(readings: DataFrame, window: WindowSpec = PROFILE_WINDOW,
                 min_end: str | None = None) -> DataFrame:
    """Exact sums and counts of the profile per window; those of several inputs can be merged.

    A reading that carries both a hybrid and an electric block contributes
    both battery temperatures.
    """
    h = to_units("hybrid_battery_temperature")
    e = to_units("electric_battery_temperature")
    cols = [
        "license_plate", "event_ms",
        to_units("speed").alias("speed_u"),
        to_units("tyre_pressure").alias("tyre_u"),
        F.col("engine_status").isin(PROFILE_CRITICAL).alias("engine_crit"),
        F.col("brake_status").isin(PROFILE_CRITICAL).alias("brake_crit"),
        (F.coalesce(h, F.lit(0)) + F.coalesce(e, F.lit(0))).alias("battery_u"),
        (h.isNotNull().cast("int") + e.isNotNull().cast("int")).alias("battery_n"),
    ]
    if min_end is not None:
        cols.append(min_end)
    return _per_window(readings.select(*cols), window, [
        F.sum("speed_u").alias("speed_sum"), F.count("speed_u").alias("speed_n"),
        F.sum("tyre_u").alias("tyre_sum"), F.count("tyre_u").alias("tyre_n"),
        F.count_if("engine_crit").alias("count_engine_stat"),
        F.count_if("brake_crit").alias("count_brake_stat"),
        F.sum("battery_u").alias("battery_sum"), F.sum("battery_n").alias("battery_n"),
    ], min_end)


def finish_profile(sums: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The profile's means (unrounded) and counts from ``profile_sums``."""
    return sums.select(
        *KEYS,
        exact_mean("speed_sum", "speed_n").alias("avg_speed"),
        exact_mean("tyre_sum", "tyre_n").alias("avg_tyre_press"),
        "count_engine_stat", "count_brake_stat",
        exact_mean("battery_sum", "battery_n").alias("avg_battery_temp"),
        *keep,
    )


def vehicle_health_profile(readings: DataFrame, window: WindowSpec = PROFILE_WINDOW,
                           min_end: str | None = None) -> DataFrame:
    """10 s profile: mean speed, tyre and battery (unrounded) and wider critical counts."""
    return finish_profile(profile_sums(readings, window, min_end))


def profile_alert_kinds(rules: dict = PROFILE_ALERTS) -> Column:
    """Array of the alert kinds a profile row belongs to, in a fixed order."""
    tests = [
        ("speed", F.col("avg_speed") >= rules["speed"]),
        ("tyre", F.col("avg_tyre_press") <= rules["tyre"]),
        ("engine", F.col("count_engine_stat") >= rules["engine"]),
        ("brake", F.col("count_brake_stat") >= rules["brake"]),
        ("battery", F.col("avg_battery_temp") >= rules["battery"]),
    ]
    arr = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(k)) for k, c in tests])
    return F.filter(arr, lambda x: x.isNotNull())


def profile_alerts(profile: DataFrame, rules: dict = PROFILE_ALERTS) -> DataFrame:
    """One row per profile window and alert kind that holds."""
    return profile.select("license_plate", "window_start",
                          F.explode(profile_alert_kinds(rules)).alias("alert_kind"))


def alarm_feeds(summary: DataFrame) -> DataFrame:
    """One row per window and alarm kind whose flag is true (a window may be in several)."""
    kinds = F.array(*[F.when(F.coalesce(F.col(c), F.lit(False)), F.lit(k)) for k, c in ALARM_KINDS])
    return summary.select(
        "license_plate", "window_start", "window_end", "type",
        F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("alarm_kind"),
    ).select("license_plate", "window_start", "window_end", "alarm_kind", "type")


def alarm_feed(summary: DataFrame, kind: str) -> DataFrame:
    """The windows of one alarm feed ('tyre', 'engine', 'brake' or 'battery')."""
    flag = dict(ALARM_KINDS)[kind]
    return summary.filter(F.coalesce(F.col(flag), F.lit(False)))
