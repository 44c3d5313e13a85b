-- Per plate: readings and readings failing each validity check; nulls never fail (DuckDB).
SELECT license_plate, count(*) AS readings,
  count(*) FILTER (WHERE collected_metrics.gps.latitude NOT BETWEEN 44.49321 AND 44.83591
                      OR collected_metrics.gps.longitude NOT BETWEEN 11.27662 AND 11.61932) AS bad_gps,
  count(*) FILTER (WHERE collected_metrics.speed NOT BETWEEN 0 AND 100) AS bad_speed,
  count(*) FILTER (WHERE collected_metrics.tyre_pressure NOT BETWEEN 1.0 AND 4.5) AS bad_tyre,
  count(*) FILTER (WHERE collected_metrics.num_psg NOT BETWEEN 0 AND 75) AS bad_passengers,
  count(*) FILTER (WHERE collected_metrics.environmental.temperature NOT BETWEEN -5 AND 30
                      OR collected_metrics.environmental.humidity NOT BETWEEN 0 AND 100) AS bad_environment,
  count(*) FILTER (WHERE collected_metrics.hybrid.battery_level NOT BETWEEN 0 AND 100
                      OR collected_metrics.hybrid.battery_temperature NOT BETWEEN 5 AND 55
                      OR collected_metrics.electric.battery_level NOT BETWEEN 0 AND 100
                      OR collected_metrics.electric.battery_temperature NOT BETWEEN 5 AND 55) AS bad_battery,
  count(*) FILTER (WHERE collected_metrics.termic.fuel_level NOT BETWEEN 0 AND 480
                      OR collected_metrics.hybrid.fuel_level NOT BETWEEN 0 AND 400) AS bad_fuel,
  count(*) FILTER (WHERE collected_metrics.engine_status NOT IN ('pessimo', 'mediocre', 'cattivo', 'accettabile', 'buono', 'ottimo', 'eccellente')
                      OR collected_metrics.brake_status NOT IN ('pessimo', 'mediocre', 'cattivo', 'accettabile', 'buono', 'ottimo', 'eccellente')) AS bad_status
FROM telemetry GROUP BY license_plate
