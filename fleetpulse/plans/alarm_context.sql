-- Each alarm with the last known position and passenger count of its plate at firing time (DuckDB).
WITH a AS (
  SELECT seq, type, license_plate,
         CAST(trunc(CASE WHEN "timestamp" < 1e12 THEN "timestamp" * 1000 ELSE "timestamp" END) AS BIGINT) AS fired_ms
  FROM alarm_events
), t AS (
  SELECT seq, license_plate, collected_metrics.gps AS gps, collected_metrics.num_psg AS num_psg,
         CAST(trunc(CASE WHEN "timestamp" < 1e12 THEN "timestamp" * 1000 ELSE "timestamp" END) AS BIGINT) AS event_ms
  FROM telemetry WHERE "timestamp" IS NOT NULL
)
SELECT a.seq, a.type, a.license_plate, a.fired_ms,
  (SELECT arg_max(t.gps, [t.event_ms, t.seq]) FROM t WHERE t.license_plate = a.license_plate
     AND t.event_ms <= a.fired_ms AND t.gps IS NOT NULL).latitude AS latitude,
  (SELECT arg_max(t.gps, [t.event_ms, t.seq]) FROM t WHERE t.license_plate = a.license_plate
     AND t.event_ms <= a.fired_ms AND t.gps IS NOT NULL).longitude AS longitude,
  (SELECT arg_max(t.num_psg, [t.event_ms, t.seq]) FROM t WHERE t.license_plate = a.license_plate
     AND t.event_ms <= a.fired_ms AND t.num_psg IS NOT NULL) AS num_psg
FROM a
