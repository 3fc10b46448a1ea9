-- Daily usage per customer from distinct readings.
WITH r AS (SELECT DISTINCT * FROM tire_telemetry WHERE customer_id IS NOT NULL)
SELECT customer_id, CAST(reading_ts AS DATE) AS reading_date, count(*) AS readings,
       CAST(sum(miles) AS BIGINT) AS miles, avg(CAST(avg_speed_mph AS DOUBLE)) AS avg_speed_mph
FROM r GROUP BY 1, 2
