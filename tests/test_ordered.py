"""Order-dependent operators against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

import brute
from fleetpulse.operators import ingest as I
from fleetpulse.operators.ordered import previous_row, prior_max, running_total
from fleetpulse.plans import arrival, ingest, reports, streams
from fleetpulse.streaming.redelivery import filter_copies


def _key(t):
    return tuple((x is None, x if x is not None else 0) for x in t)


def test_prior_max_matches_python_with_shared_orders(spark):
    # Rows sharing an order value arrive together and must not see each other.
    rows = [(1, 10), (2, 50), (2, 70), (3, 20), (5, None), (5, 5), (9, 100), (10, 1)]
    df = spark.createDataFrame(rows, "seq long, event_ms long")
    out = prior_max(df, "event_ms", ["seq"], "seq", width=2).collect()
    got = sorted(((r.seq, r.event_ms, r.prior_max) for r in out), key=_key)
    dicts = [{"seq": s, "event_ms": v} for s, v in rows]
    pm = brute.prior_max(dicts, "seq", "event_ms")
    want = sorted(((d["seq"], d["event_ms"], pm[id(d)]) for d in dicts), key=_key)
    assert got == want


def test_running_total_and_previous_row_cross_buckets(spark):
    rows = [("a", i, i * 2) for i in range(1, 40)] + [("b", i, 1) for i in range(5, 30, 3)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    rt = {(r.k, r.o): r.running_total for r in running_total(df, ["k"], "o", "v", width=4).collect()}
    for k in ("a", "b"):
        acc = 0
        for kk, o, v in sorted(x for x in rows if x[0] == k):
            acc += v
            assert rt[(k, o)] == acc
    pr = {(r.k, r.o): r.prev_v for r in previous_row(df, ["k"], ["o"], "o", 4, ["v"]).collect()}
    for k in ("a", "b"):
        prev = None
        for kk, o, v in sorted(x for x in rows if x[0] == k):
            assert pr[(k, o)] == prev
            prev = v


def test_watermark_audit_matches_python(spark, odd_dir):
    got = arrival.watermark_audit(spark, odd_dir).collect()
    t = spark.read.parquet(f"{odd_dir}/telemetry.parquet").select("seq", "timestamp").collect()
    dicts = [{"seq": r.seq, "e": brute.event_ms(r.timestamp)} for r in t]
    pm = brute.prior_max(dicts, "seq", "e")
    want = []
    for d in dicts:
        m = pm[id(d)]
        wm = None if m is None else m - 15000
        base = d["e"] - (d["e"] % 5000)
        ends = [base - 5000 * k + 60000 for k in range(12)]
        on = 12 if wm is None else sum(e > wm for e in ends)
        dropped = 0 if wm is None else sum(e <= wm - 90000 for e in ends)
        want.append((d["seq"], d["e"], wm, on, 12 - on - dropped, dropped))
    got = sorted(((r.seq, r.event_ms, r.watermark_ms, r.windows_on_time, r.windows_late, r.windows_dropped) for r in got), key=_key)
    assert got == sorted(want, key=_key)


def test_drop_redeliveries_matches_sequential_rule(spark, odd_dir):
    msgs = spark.read.parquet(f"{odd_dir}/device_messages.parquet")
    got = sorted(r.seq for r in ingest.drop_redeliveries(spark, odd_dir).collect())
    rows = [r.asDict() for r in msgs.select("seq", "mid", "dup", F.unix_micros("received_at").alias("t")).collect()]
    assert got == sorted(brute.kept_messages(rows))


def test_redelivery_edge_cases(spark):
    # Made-up messages: a copy inside the horizon, a copy of an unknown id,
    # a chain where a dropped copy must not renew the horizon, and a reused id without the flag.
    t0 = dt.datetime(2026, 3, 23, 8, 0, 0)
    rows = [
        (1, "fleet/telemetry/bus/termic", 7, False, t0),
        (2, "fleet/telemetry/bus/termic", 7, True, t0 + dt.timedelta(seconds=5)),
        (3, "fleet/telemetry/bus/termic", 9, True, t0 + dt.timedelta(seconds=6)),
        (4, "fleet/telemetry/bus/termic", 9, True, t0 + dt.timedelta(seconds=20)),
        (5, "fleet/telemetry/bus/termic", 9, True, t0 + dt.timedelta(seconds=30)),
        (6, "fleet/telemetry/bus/termic", 7, False, t0 + dt.timedelta(seconds=7)),
        (7, "fleet/telemetry/bus/termic", 7, True, t0 + dt.timedelta(seconds=27, microseconds=500)),
    ]
    df = spark.createDataFrame(rows, "seq long, topic string, mid int, dup boolean, received_at timestamp_ntz")
    df = df.withColumn("received_at", F.col("received_at").cast("timestamp"))
    kept = sorted(r.seq for r in I.drop_redeliveries(df).collect())
    assert kept == [1, 3, 5, 6, 7]


def test_running_alarm_count_counts_copies_once(spark, odd_dir):
    got = {r.seq: r.running_alarms for r in streams.running_alarm_count(spark, odd_dir).collect()}
    a = spark.read.parquet(f"{odd_dir}/alarm_events.parquet").select("seq", "license_plate").collect()
    seen = {}
    per_seq = {}
    for r in sorted({(r.seq, r.license_plate) for r in a}):
        seen[r[1]] = seen.get(r[1], 0) + 1
        per_seq[r[0]] = seen[r[1]]
    assert got == per_seq


def test_step_audit_matches_python_lag(spark, sf_small):
    got = {r.seq: r.jumps for r in reports.step_audit(spark, sf_small).collect()}
    t = spark.read.parquet(f"{sf_small}/telemetry.parquet").filter("timestamp is not null").collect()
    by_plate = {}
    for r in t:
        by_plate.setdefault(r.license_plate, []).append(r)
    speed_jumps = set()
    for plate, rs in by_plate.items():
        rs.sort(key=lambda r: (brute.event_ms(r.timestamp), r.seq))
        for prev, cur in zip(rs, rs[1:]):
            a = prev.collected_metrics and prev.collected_metrics.speed
            b = cur.collected_metrics and cur.collected_metrics.speed
            if a is not None and b is not None and abs(round(b - a, 8)) > 20:
                speed_jumps.add(cur.seq)
    assert speed_jumps == {s for s, j in got.items() if "speed" in j}


def test_every_kept_copy_shadows_later_ones(spark, tmp_path):
    """Receive times out of order, and one clock far ahead, made up for the test; one batch and many give the same."""
    draw = random.Random(4)
    rows = [dict(seq=i, mid=1, dup=True, t=t * 1_000_000) for i, t in enumerate([100, 50, 115])]
    rows += [dict(seq=3 + i, mid=draw.randint(2, 4), dup=draw.random() < 0.7, t=(2 * i + draw.randint(0, 60)) * 1_000_000) for i in range(200)]
    rows[40]["t"] = 4_000_000_000_000_000
    messages = spark.createDataFrame([(r["seq"], r["mid"], r["dup"], r["t"]) for r in rows], "seq long, mid int, dup boolean, t long").withColumn(
        "received_at", F.timestamp_micros("t")).drop("t")
    expected = sorted(brute.kept_messages(rows))
    assert 2 not in expected and sorted(r.seq for r in I.drop_redeliveries(messages).collect()) == expected
    found = []
    for batch in range(5):
        part = messages.filter(F.floor(F.col("seq") / 41) == batch)
        filter_copies(part, str(tmp_path), batch, lambda kept: found.extend(r.seq for r in kept.collect()))
    assert sorted(found) == expected
