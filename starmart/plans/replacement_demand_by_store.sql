-- Tires in service as of 2025-01-01 and how many of them wear out in 30, 60 and 90 days, by store and category.
WITH t AS (
  SELECT m.customer_id, p.category, coalesce(m.removed_on <= DATE '2025-01-01', false) AS gone,
    (CASE WHEN m.removed_on <= DATE '2025-01-01' THEN m.removed_on ELSE DATE '2025-01-01' END) - m.mounted_on AS age
  FROM tire_mounts m LEFT JOIN products p ON p.product_id = m.product_id),
a AS (SELECT * FROM t WHERE age >= 0),
k AS (SELECT category, age, count(CASE WHEN gone THEN 1 END) AS removed, sum(count(*)) OVER (PARTITION BY category ORDER BY age DESC) AS at_risk FROM a GROUP BY category, age),
ages AS (SELECT DISTINCT category, age, d FROM a, (VALUES (0), (30), (60), (90)) v(d) WHERE NOT gone),
sv AS (
  SELECT g.category, g.age, g.d, coalesce(product(CASE WHEN k.removed > 0 THEN 1 - CAST(k.removed AS DOUBLE) / k.at_risk ELSE 1 END), 1) AS s
  FROM ages g LEFT JOIN k ON k.category IS NOT DISTINCT FROM g.category AND k.age <= g.age + g.d GROUP BY ALL),
e AS (
  SELECT a.customer_id, a.category, f.d, count(*) AS tires, sum(1 - f.s / n.s) AS expected
  FROM a JOIN sv f ON f.category IS NOT DISTINCT FROM a.category AND f.age = a.age AND f.d > 0
  JOIN sv n ON n.category IS NOT DISTINCT FROM a.category AND n.age = a.age AND n.d = 0 WHERE NOT a.gone GROUP BY ALL),
w AS (SELECT customer_id, store_id, count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS share FROM service_events WHERE store_id IS NOT NULL GROUP BY customer_id, store_id)
SELECT w.store_id, e.category, e.d AS days_ahead, CAST(sum(e.tires * coalesce(w.share, 1)) AS DOUBLE) AS tires_in_service,
  sum(e.expected * coalesce(w.share, 1)) AS expected_tires
FROM e LEFT JOIN w ON w.customer_id = e.customer_id GROUP BY ALL
