-- Claims per hundred distinct orders for every catalog product.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
),
o AS (SELECT product_id, count(DISTINCT order_id) AS orders FROM lines GROUP BY product_id),
c AS (SELECT product_id, count(*) AS claim_count FROM warranty_claims WHERE product_id IS NOT NULL GROUP BY product_id),
rates AS (
  SELECT p.product_id, p.model_name, p.category,
         coalesce(c.claim_count, 0) AS claim_count, coalesce(o.orders, 0) AS orders,
         CASE WHEN coalesce(o.orders, 0) = 0 THEN CAST(0 AS DECIMAL(12,2))
              WHEN coalesce(c.claim_count, 0) = 0 THEN NULL
              ELSE CAST(((20000 * c.claim_count + o.orders) // (2 * o.orders)) * 0.01 AS DECIMAL(12,2)) END AS claim_rate_pct
  FROM products p LEFT JOIN c ON p.product_id = c.product_id LEFT JOIN o ON p.product_id = o.product_id
)
SELECT model_name, category, claim_count, orders, claim_rate_pct FROM rates
