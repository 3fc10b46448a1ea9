-- Unweighted mean tread per model, category and month of reading, for known products.
WITH r AS (SELECT DISTINCT * FROM tire_telemetry)
SELECT p.model_name, p.category, CAST(date_trunc('month', r.reading_ts) AS TIMESTAMP) AS month,
       avg(CAST(r.tread_depth_32nds AS DOUBLE)) AS avg_tread_depth_32nds
FROM r JOIN products p ON r.product_id = p.product_id
GROUP BY 1, 2, 3
