"""Ingestion: decoding, event time, routing and redelivery filtering of messages."""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import NUMBERS_ONLY, is_json_object, numeric_text, payload_text, string_at, variant_of
from ..functions.time import epoch_ms, epoch_timestamp
from ..schemas import ALARM_PAYLOAD, ALARM_TOPICS, TELEMETRY_PAYLOAD, TELEMETRY_ROW, TELEMETRY_TOPICS
from .readings import CM, battery_temperature, powertrain_type

HORIZON_MS = 20_000


def normalize_event_time(telemetry: DataFrame) -> DataFrame:
    """Epoch milliseconds (null time read as 0) and the matching UTC timestamp."""
    ms = epoch_ms("timestamp", null_as_zero=True)
    return telemetry.select("seq", ms.alias("event_ms"), F.timestamp_millis(ms).alias("event_time"))


def classify_powertrain(telemetry: DataFrame) -> DataFrame:
    """Powertrain type and battery temperature from the block a reading carries."""
    return telemetry.select("seq", "license_plate", powertrain_type().alias("type"),
                            battery_temperature().alias("battery_temperature"))


def decode_telemetry(records: DataFrame) -> DataFrame:
    """Decode telemetry records into typed payload columns plus a reject reason.

    Adds ``value_text``, ``payload`` (the declared nested schema), ``ts``
    (the event time as double) and ``reason`` ('invalid_json',
    'bad_timestamp' or null when accepted).
    """
    text = payload_text("value")
    d = records.withColumn("value_text", text)
    d = d.withColumn("_obj", is_json_object("value_text"))
    d = d.withColumn("payload", F.when(F.col("_obj"), F.from_json("value_text", TELEMETRY_PAYLOAD, NUMBERS_ONLY)))
    d = d.withColumn("ts", numeric_text(F.col("payload")["timestamp"]))
    reason = (F.when(~F.col("_obj"), F.lit("invalid_json"))
              .when(F.col("ts").isNull(), F.lit("bad_timestamp")))
    return d.withColumn("reason", reason).drop("_obj")


def flatten_payload(decoded: DataFrame, keys: list[str]) -> DataFrame:
    """Flat typed reading columns from decoded telemetry payloads."""
    p = F.col("payload")
    cm = p[CM]
    fuel = F.when(cm["termic"].isNotNull(), cm["termic"]["fuel_level"]).otherwise(cm["hybrid"]["fuel_level"])
    v = variant_of("value_text")

    def text_at(path: str, read: Column) -> Column:
        """The field if it is a JSON string; an object that repeats a key has no variant and keeps what was read."""
        return F.when(v.isNull(), read).otherwise(string_at(v, path))

    battery_level = F.when(cm["hybrid"].isNotNull(), cm["hybrid"]["battery_level"]).otherwise(
        cm["electric"]["battery_level"])
    return decoded.select(
        *keys,
        text_at("$.license_plate", p["license_plate"]).alias("license_plate"),
        epoch_ms("ts").alias("event_ms"),
        powertrain_type(cm).alias("type"),
        cm["gps"]["latitude"].alias("latitude"),
        cm["gps"]["longitude"].alias("longitude"),
        cm["speed"].alias("speed"),
        cm["tyre_pressure"].alias("tyre_pressure"),
        text_at("$.collected_metrics.brake_status", cm["brake_status"]).alias("brake_status"),
        text_at("$.collected_metrics.engine_status", cm["engine_status"]).alias("engine_status"),
        cm["num_psg"].alias("num_psg"),
        cm["environmental"]["temperature"].alias("temperature"),
        cm["environmental"]["humidity"].alias("humidity"),
        fuel.alias("fuel_level"),
        battery_level.alias("battery_level"),
        battery_temperature(cm).alias("battery_temperature"),
    )


def parse_telemetry(records: DataFrame) -> DataFrame:
    """Accepted telemetry records as flat typed readings with event time."""
    d = decode_telemetry(records.filter(F.col("topic").isin(TELEMETRY_TOPICS)))
    return flatten_payload(d.filter(F.col("reason").isNull()), ["topic", "partition", "offset"])


def decoded_records(records: DataFrame) -> DataFrame:
    """All telemetry records, decoded once: ``outcome`` is 'reading' or 'reject', and rejects keep their text and a reason."""
    d = decode_telemetry(records.filter(F.col("topic").isin(TELEMETRY_TOPICS)))
    rejected = F.col("reason").isNotNull()
    return flatten_payload(d, ["topic", "partition", "offset", "reason", F.when(rejected, F.col("value_text")).alias("value_text"),
                               F.when(rejected, "reject").otherwise("reading").alias("outcome")])


def parse_rejects(records: DataFrame) -> DataFrame:
    """Telemetry records that cannot be parsed, with the reason."""
    d = decode_telemetry(records.filter(F.col("topic").isin(TELEMETRY_TOPICS)))
    return d.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "value_text")


def payload_readings(payload_text_col: Column, keys: list[Column]) -> list[Column]:
    """Columns for the health windows from a telemetry payload text.

    A payload that is not a JSON object gives null columns (callers drop
    it); a missing or non-numeric timestamp becomes event time 0.
    """
    p = F.from_json(payload_text_col, TELEMETRY_PAYLOAD, NUMBERS_ONLY)
    cm = p[CM]
    ts = numeric_text(p["timestamp"])
    return [
        *keys,
        p["license_plate"].alias("license_plate"),
        epoch_ms(ts, null_as_zero=True).alias("event_ms"),
        powertrain_type(cm).alias("type"),
        cm["tyre_pressure"].alias("tyre_pressure"),
        cm["speed"].alias("speed"),
        cm["engine_status"].alias("engine_status"),
        cm["brake_status"].alias("brake_status"),
        (cm["hybrid"].isNotNull() | cm["electric"].isNotNull()).alias("has_battery"),
        battery_temperature(cm).alias("battery_temperature"),
        cm["hybrid"]["battery_temperature"].alias("hybrid_battery_temperature"),
        cm["electric"]["battery_temperature"].alias("electric_battery_temperature"),
    ]


def parse_alarm_records(records: DataFrame) -> DataFrame:
    """Alarm records decoded into typed rows; broken ones give no row."""
    d = records.filter(F.col("topic").isin(ALARM_TOPICS)).withColumn("value_text", payload_text("value"))
    d = d.filter(is_json_object("value_text")).withColumn("p", F.from_json("value_text", ALARM_PAYLOAD))
    fired = numeric_text(F.col("p")["timestamp"])
    armed = numeric_text(F.col("p")["created_at"])
    d = d.filter(fired.isNotNull() & armed.isNotNull())
    info = F.col("p")["info_autobus"]
    v = variant_of(F.col("value_text"))
    return d.select(
        "topic", "partition", "offset",
        string_at(v, "$.type").alias("type"), string_at(v, "$.license_plate").alias("license_plate"),
        epoch_timestamp(armed).alias("created_at"), epoch_timestamp(fired).alias("fired_at"),
        info["gps"]["latitude"].alias("latitude"), info["gps"]["longitude"].alias("longitude"),
        info["num_psg"].alias("num_psg"))


def broker_topic(device_topic) -> Column:
    """Device topic with '/' turned into '.'."""
    c = F.col(device_topic) if isinstance(device_topic, str) else device_topic
    return F.translate(c, "/", ".")


def processing_topic(topic) -> Column:
    """The processing copy of a broker topic: 'telemetry' → 'processing', 'data' before the last level."""
    c = F.col(topic) if isinstance(topic, str) else topic
    parts = F.split(F.replace(c, F.lit("telemetry"), F.lit("processing")), r"\.", -1)
    head = F.slice(parts, 1, F.size(parts) - 1)
    return F.array_join(F.concat(head, F.array(F.lit("data")), F.array(F.element_at(parts, -1))), ".")


def routed_topics(device_topic) -> Column:
    """Array of the broker topics a device message goes to."""
    first = broker_topic(device_topic)
    return F.when(first.contains("alarm"), F.array(first)).otherwise(F.array(first, processing_topic(first)))


def route_topics(messages: DataFrame) -> DataFrame:
    """One row per message and broker topic, each with the JSON content-encoding header."""
    return messages.select("seq", F.explode(routed_topics("topic")).alias("topic"),
                           F.lit("content-encoding").alias("header_key"), F.lit("JSON").alias("header_value"))


def encode_json(telemetry: DataFrame) -> DataFrame:
    """Readings serialised to JSON text that parses back with the telemetry schema."""
    return telemetry.select("seq", F.to_json(F.struct("license_plate", "timestamp", "collected_metrics")).alias("json"))


def decode_json_readings(df: DataFrame, col: str = "json") -> DataFrame:
    """Inverse of ``encode_json``."""
    p = F.from_json(col, TELEMETRY_ROW)
    return df.select("seq", p["license_plate"].alias("license_plate"), p["timestamp"].alias("timestamp"),
                     p["collected_metrics"].alias("collected_metrics"))


# --- redelivery filter -------------------------------------------------------

def _greedy_keep(pdf: pd.DataFrame, horizon_us: int) -> pd.DataFrame:
    """Of one id's open copies in arrival order, keep each unless a kept one was received within the horizon before it."""
    pdf = pdf.sort_values("seq", kind="stable")
    kept_times: list[int] = []
    keep = []
    for t in pdf["t"].tolist():
        place = bisect_right(kept_times, t)
        shadowed = place > 0 and t - kept_times[place - 1] <= horizon_us
        keep.append(not shadowed)
        if not shadowed:
            kept_times.insert(place, t)
    return pdf.loc[keep, ["seq"]]


def drop_redeliveries(messages: DataFrame, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Drop messages flagged ``dup`` that follow a kept message with their id by 0 to 20 s.

    Messages without the flag are always kept. Most flagged copies follow
    their original closely: a bucketed equi-join on (mid, time bucket)
    against unflagged messages settles them without any ordering. Only the
    few copies left over need the sequential rule (a kept copy shadows later
    copies; dropped ones do not renew the horizon). Copies of an id are replayed
    in pieces whose receive times lie further apart than the horizon, so that
    a piece stays small however long the history is.
    """
    horizon_us = horizon_ms * 1000
    m = messages.withColumn("t", F.unix_micros("received_at"))
    plain = m.filter(~F.col("dup")).select("mid", F.col("seq").alias("pseq"), F.col("t").alias("pt"))
    dups = m.filter(F.col("dup"))

    def bucket(c: str) -> Column:
        return F.floor(F.col(c) / horizon_us).cast("long")

    # Copies are few: replicate them into their own and the previous time
    # bucket, and leave the large unflagged side as it is.
    probe = dups.select("seq", "mid", "t").withColumn("_b", bucket("t"))
    probe = probe.withColumn("_b", F.explode(F.array(F.col("_b"), F.col("_b") - 1)))
    near = plain.withColumn("_b", bucket("pt"))
    shadow = probe.join(near, ["mid", "_b"]).filter(
        (F.col("pseq") < F.col("seq")) & (F.col("t") - F.col("pt")).between(0, horizon_us)).select("seq").distinct()
    open_dups = dups.select("seq", "mid", "t").join(shadow, "seq", "left_anti")
    in_order = Window.partitionBy("mid").orderBy("t", "seq")
    apart = open_dups.withColumn("_apart", F.coalesce(F.col("t") - F.lag("t").over(in_order) > horizon_us, F.lit(True)).cast("int"))
    pieces = apart.withColumn("_piece", F.sum("_apart").over(in_order))
    sized = pieces.withColumn("_copies", F.count("*").over(Window.partitionBy("mid", "_piece")))
    replayed = sized.filter("_copies > 1").select("mid", "_piece", "seq", "t").groupBy("mid", "_piece").applyInPandas(
        lambda pdf: _greedy_keep(pdf, horizon_us), "seq long")
    kept = dups.join(sized.filter("_copies = 1").select("seq").unionByName(replayed), "seq", "left_semi")
    return m.filter(~F.col("dup")).unionByName(kept).drop("t")
