-- Tread lost per 30 days by the same tires in the 90 days before and after a service visit, one fit per service type.
WITH r AS (
  SELECT DISTINCT telemetry_id, customer_id, product_id, location, reading_ts, CAST(reading_ts AS DATE) AS d, CAST(tread_depth_32nds AS DOUBLE) AS y,
    epoch_us(reading_ts - TIMESTAMP '2022-01-01') / 86400e6 AS t
  FROM tire_telemetry WHERE reading_ts IS NOT NULL AND tread_depth_32nds != 99.99),
f AS (
  SELECT r.telemetry_id, r.customer_id, r.product_id, r.d, r.t, r.y, min(m.mount_id) AS mount_id
  FROM r JOIN tire_mounts m ON m.customer_id = r.customer_id AND m.product_id = r.product_id AND m.location = r.location
    AND m.mounted_on <= r.d AND (m.removed_on IS NULL OR m.removed_on >= r.d)
  GROUP BY ALL HAVING count(*) = 1),
c AS (
  SELECT s.service_type, s.service_id, f.mount_id, f.d > s.service_date AS later, min(t) < max(t) AS fits, regr_sxx(y, t) AS xx, regr_sxy(y, t) AS xy
  FROM service_events s JOIN f ON f.customer_id = s.customer_id AND f.product_id = s.product_id
    AND f.d != s.service_date AND f.d BETWEEN s.service_date - 90 AND s.service_date + 90
  GROUP BY ALL),
b AS (SELECT * FROM c WHERE fits AND NOT later),
a AS (SELECT * FROM c WHERE fits AND later)
SELECT b.service_type, count(*) AS cases, -30 * sum(b.xy) / sum(b.xx) AS wear_before, -30 * sum(a.xy) / sum(a.xx) AS wear_after,
  -30 * sum(a.xy) / sum(a.xx) + 30 * sum(b.xy) / sum(b.xx) AS change
FROM b JOIN a ON a.service_id = b.service_id AND a.mount_id = b.mount_id
GROUP BY b.service_type
