-- Use, wear and claims of each mounted tire between its mounting and its removal or 2025-01-01.
WITH m AS (SELECT *, coalesce(removed_on, DATE '2025-01-01') AS end_date FROM tire_mounts),
r AS (SELECT DISTINCT * EXCLUDE (ingest_ts) FROM tire_telemetry WHERE reading_ts IS NOT NULL),
owned AS (
  SELECT r.telemetry_id, any_value(r.reading_ts) AS ts, any_value(r.miles) AS miles, any_value(nullif(r.tread_depth_32nds, 99.99)) AS tread,
    max(struct_pack(a := m.mounted_on, b := m.mount_id, c := m.end_date)) AS tire
  FROM r JOIN m ON m.customer_id = r.customer_id AND m.product_id = r.product_id AND m.location = r.location
    AND m.mounted_on <= CAST(r.reading_ts AS DATE)
  GROUP BY r.telemetry_id),
used AS (
  SELECT tire.b AS mount_id, count(*) AS readings, sum(miles) AS miles, count(tread) AS measured,
    arg_min(tread, struct_pack(a := ts, b := telemetry_id)) FILTER (tread IS NOT NULL) AS first,
    arg_max(tread, struct_pack(a := ts, b := telemetry_id)) FILTER (tread IS NOT NULL) AS last
  FROM owned WHERE CAST(ts AS DATE) <= tire.c GROUP BY 1),
claimed AS (
  SELECT m.mount_id, count(*) AS claims FROM m JOIN warranty_claims w
  ON w.customer_id = m.customer_id AND w.product_id = m.product_id AND w.claim_date BETWEEN m.mounted_on AND m.end_date GROUP BY 1)
SELECT m.mount_id, m.customer_id, m.product_id, m.location, m.mounted_on, m.end_date, CAST(m.end_date - m.mounted_on AS INT) AS life_days,
  coalesce(u.readings, 0) AS readings, CAST(coalesce(u.miles, 0) AS BIGINT) AS miles,
  CASE WHEN u.measured > 1 THEN u.first - u.last END AS tread_lost, coalesce(c.claims, 0) AS claims
FROM m LEFT JOIN used u USING (mount_id) LEFT JOIN claimed c USING (mount_id)
