-- Per quarter's start and customer-product pair with known readings: the last 90 days, earlier claims, and whether a claim follows.
WITH s AS (SELECT CAST(unnest(generate_series(DATE '2022-04-01', DATE '2024-10-01', INTERVAL 3 MONTH)) AS DATE) AS snapshot),
r AS (SELECT DISTINCT *, CAST(reading_ts AS DATE) AS d FROM tire_telemetry WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
u AS (
  SELECT snapshot, customer_id, product_id, count(*) AS readings, coalesce(sum(miles), 0) AS miles,
    avg(CAST(CASE WHEN tire_pressure_psi != 0 THEN tire_pressure_psi END AS DOUBLE)) AS mean_pressure,
    count(CASE WHEN tire_pressure_psi > 0 AND tire_pressure_psi < 28 THEN 1 END) AS low_pressure_readings,
    min(CASE WHEN tread_depth_32nds != 99.99 THEN tread_depth_32nds END) AS min_tread
  FROM r JOIN s ON d >= snapshot - 90 AND d < snapshot AND ingest_ts < CAST(snapshot AS TIMESTAMP) GROUP BY ALL)
SELECT u.*,
  (SELECT count(*) FROM service_events v WHERE v.customer_id = u.customer_id AND v.product_id = u.product_id
    AND v.service_date >= u.snapshot - 90 AND v.service_date < u.snapshot) AS visits,
  (SELECT count(*) FROM warranty_claims c WHERE c.customer_id = u.customer_id AND c.product_id = u.product_id AND c.claim_date < u.snapshot) AS earlier_claims,
  EXISTS (SELECT 1 FROM warranty_claims c WHERE c.customer_id = u.customer_id AND c.product_id = u.product_id
    AND c.claim_date BETWEEN u.snapshot AND u.snapshot + 89) AS claim_follows
FROM u
