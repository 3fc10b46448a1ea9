-- Deliveries, distinct readings, repeated readings and extra deliveries per tire position.
WITH c AS (
  SELECT location, count(*) AS copies
  FROM tire_telemetry
  GROUP BY telemetry_id, customer_id, product_id, reading_ts, miles, avg_speed_mph, ambient_temp_f, road_condition,
           tread_depth_32nds, tire_pressure_psi, location, ingest_ts
)
SELECT location, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS readings,
       count(*) FILTER (WHERE copies > 1) AS repeated_readings, CAST(sum(copies) - count(*) AS BIGINT) AS extra_deliveries
FROM c GROUP BY location
