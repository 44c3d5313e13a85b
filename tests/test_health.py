"""Health windows against an independent DuckDB statement of the same rules."""

from __future__ import annotations

import importlib.resources as res

from fleetpulse.plans import health
from compare import assert_same, duck


def _sql(name):
    return res.files("fleetpulse.plans").joinpath(name).read_text()


def test_health_revisions_matches_sql(spark, sf_mid):
    from fleetpulse.plans import arrival
    assert_same(arrival.health_revisions(spark, sf_mid), duck(sf_mid), _sql("health_revisions.sql"))


def test_health_profile_matches_sql(spark, odd_dir):
    assert_same(health.vehicle_health_profile(spark, odd_dir), duck(odd_dir), _sql("health_profile.sql"))


def test_range_audit_matches_sql(spark, odd_dir):
    from fleetpulse.plans import reports
    assert_same(reports.range_audit(spark, odd_dir), duck(odd_dir), _sql("range_audit.sql"))


def test_alarm_context_matches_sql(spark, odd_dir):
    from fleetpulse.plans import reports
    assert_same(reports.alarm_context(spark, odd_dir), duck(odd_dir), _sql("alarm_context.sql"))


def test_stream_equals_batch(spark, sf_small):
    from fleetpulse.plans import streams
    from compare import spark_rows
    cols = health.vehicle_health(spark, sf_small).columns
    a = sorted(spark_rows(streams.stream_equals_batch(spark, sf_small), cols), key=repr)
    b = sorted(spark_rows(health.vehicle_health(spark, sf_small), cols), key=repr)
    assert a == b


def test_fleet_activity_hourly_matches_sql(spark, odd_dir):
    from fleetpulse.plans import reports
    assert_same(reports.fleet_activity_hourly(spark, odd_dir), duck(odd_dir), _sql("fleet_activity_hourly.sql"))


def test_alarm_rate_windows_matches_sql(spark, odd_dir):
    from fleetpulse.plans import reports
    assert_same(reports.alarm_rate_windows(spark, odd_dir), duck(odd_dir), _sql("alarm_rate_windows.sql"))


def test_avg_battery_temp_matches_sql(spark, odd_dir):
    assert_same(health.avg_battery_temp(spark, odd_dir), duck(odd_dir), _sql("avg_battery_temp.sql"))
