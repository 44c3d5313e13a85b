-- Alarms and distinct plates per type in 1 h windows sliding every 15 min (DuckDB).
WITH a AS (
  SELECT type, license_plate,
         CAST(trunc(CASE WHEN "timestamp" < 1e12 THEN "timestamp" * 1000 ELSE "timestamp" END) AS BIGINT) AS e
  FROM alarm_events
), w AS (
  SELECT a.*, (e - ((e % 900000) + 900000) % 900000) - 900000 * k AS window_start FROM a, range(0, 4) t(k)
)
SELECT type, window_start, window_start + 3600000 AS window_end, count(*) AS alarms,
       count(DISTINCT license_plate) AS plates
FROM w GROUP BY type, window_start
