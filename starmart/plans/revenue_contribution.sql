-- Revenue, share and rank of each region in the 2024 total and of each store within its region.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
),
y AS (SELECT l.store_id, s.region, l.line_total FROM lines l LEFT JOIN stores s ON l.store_id = s.store_id
      WHERE year(l.order_date) = 2024),
tot AS (SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(22,2)) AS r FROM y),
reg AS (SELECT region, CAST(coalesce(sum(line_total), 0) AS DECIMAL(22,2)) AS r FROM y GROUP BY region),
sto AS (SELECT region, store_id, CAST(coalesce(sum(line_total), 0) AS DECIMAL(22,2)) AS r FROM y WHERE store_id IS NOT NULL GROUP BY region, store_id),
rows_ AS (
  SELECT 'total' AS level, NULL AS region, NULL AS store_id, r, r AS d, 1 AS rank FROM tot
  UNION ALL
  SELECT 'region', reg.region, NULL, reg.r, tot.r, CAST(rank() OVER (ORDER BY reg.r DESC) AS INTEGER) FROM reg CROSS JOIN tot
  UNION ALL
  SELECT 'store', sto.region, sto.store_id, sto.r, reg.r,
         CAST(rank() OVER (PARTITION BY sto.region ORDER BY sto.r DESC) AS INTEGER)
  FROM sto JOIN reg ON sto.region IS NOT DISTINCT FROM reg.region
)
SELECT level, region, store_id, r AS sales_revenue,
       CASE WHEN d = 0 THEN NULL ELSE
         CAST(sign(r) * sign(d) * ((20000 * abs(CAST(r * 100 AS HUGEINT)) + abs(CAST(d * 100 AS HUGEINT))) // (2 * abs(CAST(d * 100 AS HUGEINT)))) * 0.01 AS DECIMAL(12,2)) END AS share_pct,
       CAST(rank AS INTEGER) AS rank
FROM rows_
