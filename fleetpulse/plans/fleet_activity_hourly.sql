-- Readings and distinct plates per UTC hour of event time (DuckDB).
WITH r AS (
  SELECT license_plate,
         CAST(trunc(CASE WHEN "timestamp" < 1e12 THEN "timestamp" * 1000 ELSE "timestamp" END) AS BIGINT) AS e
  FROM telemetry WHERE "timestamp" IS NOT NULL
)
SELECT make_timestamp((e - ((e % 3600000) + 3600000) % 3600000) * 1000) AS hour,
       count(*) AS readings, count(DISTINCT license_plate) AS vehicles
FROM r GROUP BY 1
