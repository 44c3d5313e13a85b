-- Final health windows when readings may revise a window for 15 s disorder plus 90 s lateness (DuckDB).
WITH r AS (
  SELECT seq, license_plate,
         CAST(trunc(CASE WHEN coalesce("timestamp", 0) < 1e12 THEN coalesce("timestamp", 0) * 1000
                         ELSE "timestamp" END) AS BIGINT) AS event_ms,
         CASE WHEN collected_metrics.hybrid IS NOT NULL THEN 'hybrid'
              WHEN collected_metrics.electric IS NOT NULL THEN 'electric' ELSE 'termic' END AS type,
         CAST(round(collected_metrics.tyre_pressure * 1000000) AS BIGINT) AS tyre_u,
         collected_metrics.engine_status IN ('pessimo', 'mediocre') AS e_crit,
         collected_metrics.brake_status IN ('pessimo', 'mediocre') AS b_crit,
         CASE WHEN collected_metrics.hybrid IS NOT NULL THEN CAST(round(collected_metrics.hybrid.battery_temperature * 1000000) AS BIGINT)
              WHEN collected_metrics.electric IS NOT NULL THEN CAST(round(collected_metrics.electric.battery_temperature * 1000000) AS BIGINT) END AS batt_u
  FROM telemetry
), m AS (
  SELECT r.*, max(event_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r
), w AS (
  SELECT * FROM (
    SELECT m.*, (event_ms - ((event_ms % 5000) + 5000) % 5000) - 5000 * k AS window_start
    FROM m, range(0, 12) t(k)) x
  WHERE prior_max IS NULL OR window_start + 60000 > prior_max - 105000
), a AS (
  SELECT license_plate, window_start, window_start + 60000 AS window_end,
         CAST(sum(tyre_u) AS BIGINT) AS ts, count(tyre_u) AS tn,
         CAST(sum(CASE WHEN e_crit THEN 1 ELSE 0 END) AS BIGINT) AS ce, CAST(sum(CASE WHEN b_crit THEN 1 ELSE 0 END) AS BIGINT) AS cb,
         CAST(sum(batt_u) AS BIGINT) AS bs, count(batt_u) AS bn,
         arg_max(type, [event_ms, seq]) AS type
  FROM w GROUP BY license_plate, window_start
)
SELECT license_plate, type, window_start, window_end,
       CASE WHEN tn > 0 THEN sign(ts) * ((2 * abs(ts) + 100 * tn) // (200 * tn)) / 10000.0 END AS avg_tyre_press,
       ce AS count_engine_stat, cb AS count_brake_stat,
       coalesce(ts <= tn * 2000000, false) AS alarm_tyre_press,
       ce >= 12 AS alarm_engine_stat, cb >= 15 AS alarm_brake_stat,
       CASE WHEN type <> 'termic' AND bn > 0 THEN sign(bs) * ((2 * abs(bs) + 100 * bn) // (200 * bn)) / 10000.0 END AS avg_battery_temp,
       CASE WHEN type <> 'termic' THEN coalesce(bs >= bn * 45000000, false) END AS alarm_battery_temp
FROM a
