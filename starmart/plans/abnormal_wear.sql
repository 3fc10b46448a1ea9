-- Tread lost per 30 days per model over the 90 days to 2025-01-01, with z-scores across models.
WITH r AS (SELECT DISTINCT * FROM tire_telemetry),
k AS (
  SELECT p.model_name, p.category, CAST(r.tread_depth_32nds AS DOUBLE) AS y,
         epoch_us(r.reading_ts - TIMESTAMP '2024-10-03 00:00:00') / 86400000000.0 AS x
  FROM r JOIN products p ON r.product_id = p.product_id
  WHERE r.tread_depth_32nds IS NOT NULL
    AND r.reading_ts > TIMESTAMP '2024-10-03 00:00:00' AND r.reading_ts <= TIMESTAMP '2025-01-01 00:00:00'
),
g AS (
  SELECT model_name, category, count(*) AS readings,
         CASE WHEN var_pop(x) > 0 THEN -30 * regr_slope(y, x) END AS wear_rate
  FROM k GROUP BY 1, 2
),
s AS (SELECT avg(wear_rate) AS m, stddev_samp(wear_rate) AS sd FROM g)
SELECT g.model_name, g.category, g.readings, g.wear_rate,
       CASE WHEN g.wear_rate IS NULL OR s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (g.wear_rate - s.m) / s.sd END AS z_score,
       coalesce(CASE WHEN g.wear_rate IS NULL OR s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (g.wear_rate - s.m) / s.sd END > 2, false) AS is_abnormal
FROM g CROSS JOIN s
