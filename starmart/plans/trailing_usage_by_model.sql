-- Per tire model and day: its usage in the 90 days before that day.
WITH r AS (
  SELECT DISTINCT t.*, p.model_name, p.category, CAST(t.reading_ts AS DATE) AS d
  FROM tire_telemetry t JOIN products p ON p.product_id = t.product_id WHERE t.reading_ts IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT model_name, category, day, count(*) AS readings,
  count(DISTINCT CASE WHEN customer_id IS NOT NULL AND location IS NOT NULL THEN (customer_id, product_id, location) END) AS tires,
  coalesce(sum(miles), 0) AS miles,
  CAST(sum(CASE WHEN tire_pressure_psi != 0 THEN tire_pressure_psi END) AS DOUBLE) / nullif(count(CASE WHEN tire_pressure_psi != 0 THEN 1 END), 0) AS mean_pressure,
  count(CASE WHEN tire_pressure_psi > 0 AND tire_pressure_psi < 28 THEN 1 END) AS low_pressure_readings
FROM r JOIN days ON d >= day - 90 AND d < day
GROUP BY model_name, category, day
