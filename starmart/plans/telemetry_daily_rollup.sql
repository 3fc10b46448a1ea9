-- Readings and sensor means per product and reading date.
WITH r AS (SELECT DISTINCT * FROM tire_telemetry)
SELECT product_id, CAST(reading_ts AS DATE) AS reading_date, count(*) AS readings,
       avg(CAST(tread_depth_32nds AS DOUBLE)) AS avg_tread, min(tread_depth_32nds) AS min_tread,
       avg(CAST(tire_pressure_psi AS DOUBLE)) AS avg_pressure, avg(CAST(ambient_temp_f AS DOUBLE)) AS avg_temp_f
FROM r GROUP BY 1, 2
