-- Tires whose latest measured tread is at or below 4.00.
WITH r AS (SELECT DISTINCT * FROM tire_telemetry
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND location IS NOT NULL AND tread_depth_32nds IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY customer_id, product_id, location
                                   ORDER BY reading_ts DESC NULLS LAST, telemetry_id DESC) AS rn FROM r)
SELECT customer_id, product_id, location, reading_ts, telemetry_id, tread_depth_32nds
FROM k WHERE rn = 1 AND tread_depth_32nds <= 4.00
