-- Hourly per-product aggregates of distinct on-time readings (arrived within 48 hours).
WITH r AS (SELECT DISTINCT * FROM tire_telemetry
           WHERE NOT (epoch_us(ingest_ts - reading_ts) > 48 * 3600 * 1000000::BIGINT))
SELECT product_id, date_trunc('hour', reading_ts) AS window_start,
       date_trunc('hour', reading_ts) + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       avg(CAST(tire_pressure_psi AS DOUBLE)) AS avg_pressure, avg(CAST(tread_depth_32nds AS DOUBLE)) AS avg_tread,
       min(tread_depth_32nds) AS min_tread
FROM r GROUP BY 1, 2, 3
