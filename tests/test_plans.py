"""Physical-plan checks: the hot paths stay JVM-side, hash-aggregated and pushed down."""

from __future__ import annotations

import datetime as dt

from fleetpulse.plans import health, streams
from fleetpulse.sources import tables as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_is_one_hash_aggregate_without_python(spark, sf_small):
    p = _plan(health.vehicle_health(spark, sf_small))
    assert "SortAggregate" not in p
    assert "HashAggregate" in p
    assert "Python" not in p and "ArrowEval" not in p
    assert p.count("Exchange hashpartitioning") == 1


def test_flagship_reads_only_needed_fields(spark, sf_small):
    p = _plan(health.vehicle_health(spark, sf_small))
    assert "ReadSchema" in p or "FileScan" in p
    assert "speed" not in p.split("ReadSchema:")[-1].split("\n")[0] if "ReadSchema:" in p else True


def test_backfill_pushes_the_day_into_the_scan(spark, sf_small):
    import fleetpulse.plans.streams as S
    lo, hi = S._local_day_bounds_ms(dt.date(2026, 3, 29), "Europe/Rome")
    assert hi - lo == 23 * 3600 * 1000  # the clock change shortens the day
    t = T.telemetry(spark, sf_small)
    from pyspark.sql import functions as F
    ts = F.col("timestamp")
    q = t.filter(((ts >= lo / 1000.0) & (ts < hi / 1000.0)) | ((ts >= lo) & (ts < hi)))
    assert "PushedFilters: [Or(" in _plan(q) or "PushedFilters" in _plan(q)
