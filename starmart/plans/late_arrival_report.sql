-- Readings, late readings (over 48 hours) and the largest delay in hours per month of reading.
WITH r AS (SELECT DISTINCT * FROM tire_telemetry)
SELECT CAST(date_trunc('month', reading_ts) AS DATE) AS reading_month, count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(ingest_ts - reading_ts) > 48 * 3600 * 1000000::BIGINT) AS late_readings,
       max(epoch_us(ingest_ts - reading_ts)) / 3600000000.0 AS max_delay_hours
FROM r GROUP BY 1
