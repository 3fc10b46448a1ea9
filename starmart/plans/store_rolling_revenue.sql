-- Daily revenue per store with its trailing 90-day total.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
),
d AS (SELECT store_id, order_date, coalesce(sum(line_total), 0) AS day_revenue FROM lines
      WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.store_id, a.order_date, a.day_revenue, sum(b.day_revenue) AS rolling_90d_revenue
FROM d a JOIN d b ON a.store_id = b.store_id AND b.order_date BETWEEN a.order_date - 89 AND a.order_date
GROUP BY 1, 2, 3
