-- Unbroken runs of monthly checks in which a model wears over 2 standard deviations faster than the mean of all models.
WITH r AS (
  SELECT DISTINCT telemetry_id, customer_id, product_id, location, reading_ts, CAST(reading_ts AS DATE) AS d, CAST(tread_depth_32nds AS DOUBLE) AS y,
    epoch_us(reading_ts - TIMESTAMP '2022-01-01') / 86400e6 AS t
  FROM tire_telemetry WHERE reading_ts IS NOT NULL AND tread_depth_32nds != 99.99),
f AS (
  SELECT r.telemetry_id, r.product_id, r.d, r.t, r.y, min(m.mount_id) AS mount_id
  FROM r JOIN tire_mounts m ON m.customer_id = r.customer_id AND m.product_id = r.product_id AND m.location = r.location
    AND m.mounted_on <= r.d AND (m.removed_on IS NULL OR m.removed_on >= r.d)
  GROUP BY ALL HAVING count(*) = 1),
c AS (SELECT CAST(unnest(generate_series(DATE '2022-04-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS c),
w AS (
  SELECT p.model_name, p.category, c, t - avg(t) OVER q AS t, y - avg(y) OVER q AS y
  FROM f JOIN products p ON p.product_id = f.product_id JOIN c ON f.d >= c - 90 AND f.d < c
  WINDOW q AS (PARTITION BY c, p.model_name, p.category, f.mount_id)),
g AS (SELECT model_name, category, c, -30 * sum(t * y) / sum(t * t) AS rate FROM w GROUP BY ALL HAVING count(*) >= 20 AND sum(t * t) > 1e-6),
z AS (SELECT *, (rate - avg(rate) OVER (PARTITION BY c)) / nullif(stddev_samp(rate) OVER (PARTITION BY c), 0) AS z FROM g),
s AS (
  SELECT *, year(c) * 12 + month(c) - row_number() OVER (PARTITION BY model_name, category ORDER BY c) AS spell FROM z WHERE z > 2)
SELECT model_name, category, min(c) AS first_check, max(c) AS last_check, CAST(count(*) AS INTEGER) AS checks, max(z) AS peak_z
FROM s GROUP BY model_name, category, spell
