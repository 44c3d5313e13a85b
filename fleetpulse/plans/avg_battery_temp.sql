-- Mean battery temperature of hybrid and electric readings per plate and 60 s / 5 s window (DuckDB).
WITH r AS (
  SELECT license_plate,
         CAST(trunc(CASE WHEN coalesce("timestamp", 0) < 1e12 THEN coalesce("timestamp", 0) * 1000
                         ELSE "timestamp" END) AS BIGINT) AS e,
         CAST(round(CASE WHEN collected_metrics.hybrid IS NOT NULL THEN collected_metrics.hybrid.battery_temperature
                         ELSE collected_metrics.electric.battery_temperature END * 1000000) AS BIGINT) AS u
  FROM telemetry
  WHERE collected_metrics.hybrid IS NOT NULL OR collected_metrics.electric IS NOT NULL
), w AS (
  SELECT r.*, (e - ((e % 5000) + 5000) % 5000) - 5000 * k AS window_start FROM r, range(0, 12) t(k)
), a AS (
  SELECT license_plate, window_start, CAST(sum(u) AS BIGINT) AS s, count(u) AS n FROM w GROUP BY 1, 2
)
SELECT license_plate, window_start, window_start + 60000 AS window_end,
       CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + 100 * n) // (200 * n)) / 10000.0 END AS avg_battery_temp
FROM a
