-- Revenue, orders and average order value on weekend days versus weekdays.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
)
SELECT isodow(order_date) IN (6, 7) AS is_weekend, sum(line_total) AS revenue, count(DISTINCT order_id) AS orders,
       CAST(sum(line_total) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM lines WHERE order_date IS NOT NULL GROUP BY 1
