-- Latest reading of every mounted tire and its count of distinct readings.
WITH r AS (SELECT DISTINCT * FROM tire_telemetry
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND location IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY customer_id, product_id, location
                                   ORDER BY reading_ts DESC NULLS LAST, telemetry_id DESC) AS rn,
             count(*) OVER (PARTITION BY customer_id, product_id, location) AS readings FROM r)
SELECT customer_id, product_id, location, reading_ts AS last_reading_ts, telemetry_id, tread_depth_32nds,
       tire_pressure_psi, readings
FROM k WHERE rn = 1
