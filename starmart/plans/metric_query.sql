-- Example metrics request: measures by product category and store region for 2024.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
)
SELECT p.category AS product_category, s.region AS store_region, sum(l.line_total) AS total_revenue, CAST(sum(l.quantity) AS BIGINT) AS total_units, count(DISTINCT l.order_id) AS distinct_orders, CAST(sum(l.line_total) AS DOUBLE) / nullif(count(DISTINCT l.order_id), 0) AS average_order_value
FROM lines l LEFT JOIN products p ON l.product_id = p.product_id LEFT JOIN stores s ON l.store_id = s.store_id
WHERE year(l.order_date) = 2024
GROUP BY 1, 2
