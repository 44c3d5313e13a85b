-- 10 s / 1 s health profile per vehicle: unrounded means and wider critical counts (DuckDB).
WITH r AS (
  SELECT license_plate,
         CAST(trunc(CASE WHEN coalesce("timestamp", 0) < 1e12 THEN coalesce("timestamp", 0) * 1000
                         ELSE "timestamp" END) AS BIGINT) AS event_ms,
         CAST(round(collected_metrics.speed * 1000000) AS BIGINT) AS speed_u,
         CAST(round(collected_metrics.tyre_pressure * 1000000) AS BIGINT) AS tyre_u,
         collected_metrics.engine_status IN ('pessimo', 'mediocre', 'cattivo') AS e_crit,
         collected_metrics.brake_status IN ('pessimo', 'mediocre', 'cattivo') AS b_crit,
         CAST(round(collected_metrics.hybrid.battery_temperature * 1000000) AS BIGINT) AS hb,
         CAST(round(collected_metrics.electric.battery_temperature * 1000000) AS BIGINT) AS eb
  FROM telemetry
), w AS (
  SELECT r.*, (event_ms - ((event_ms % 1000) + 1000) % 1000) - 1000 * k AS window_start
  FROM r, range(0, 10) t(k)
)
SELECT license_plate, window_start, window_start + 10000 AS window_end,
       sum(speed_u) / (count(speed_u) * 1000000.0) AS avg_speed,
       sum(tyre_u) / (count(tyre_u) * 1000000.0) AS avg_tyre_press,
       CAST(sum(CASE WHEN e_crit THEN 1 ELSE 0 END) AS BIGINT) AS count_engine_stat,
       CAST(sum(CASE WHEN b_crit THEN 1 ELSE 0 END) AS BIGINT) AS count_brake_stat,
       CASE WHEN count(hb) + count(eb) > 0 THEN (coalesce(sum(hb), 0) + coalesce(sum(eb), 0)) / ((count(hb) + count(eb)) * 1000000.0) END AS avg_battery_temp
FROM w GROUP BY license_plate, window_start
