-- Intervals between rotations per tire up to 2025-01-01, with the miles driven in each.
WITH r AS (
  SELECT DISTINCT telemetry_id, customer_id, product_id, location, CAST(reading_ts AS DATE) AS day, miles FROM tire_telemetry
  WHERE reading_ts < TIMESTAMP '2025-01-01' AND customer_id IS NOT NULL AND product_id IS NOT NULL AND location IS NOT NULL),
tires AS (SELECT customer_id, product_id, location, min(day) AS start FROM r GROUP BY ALL),
starts AS (
  SELECT * FROM tires
  UNION
  SELECT t.customer_id, t.product_id, t.location, s.service_date FROM tires t JOIN service_events s
  ON s.customer_id = t.customer_id AND s.product_id = t.product_id AND s.service_type = 'Rotation'
    AND s.service_date > t.start AND s.service_date < DATE '2025-01-01'),
spans AS (SELECT *, lead(start) OVER (PARTITION BY customer_id, product_id, location ORDER BY start) AS next FROM starts),
sums AS (
  SELECT s.customer_id, s.product_id, s.location, s.start, coalesce(s.next, DATE '2025-01-01') AS stop, s.next IS NULL AS is_open,
    CAST(coalesce(sum(r.miles), 0) AS BIGINT) AS miles
  FROM spans s LEFT JOIN r ON r.customer_id = s.customer_id AND r.product_id = s.product_id AND r.location = s.location
    AND r.day >= s.start AND r.day < coalesce(s.next, DATE '2025-01-01')
  GROUP BY ALL)
SELECT customer_id, product_id, location, start AS interval_start, stop AS interval_end, CAST(stop - start AS INT) AS days, miles, is_open,
  stop - start > 180 OR miles > 5000 AS is_overdue
FROM sums
