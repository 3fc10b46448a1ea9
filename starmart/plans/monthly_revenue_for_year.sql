-- Monthly revenue by category for 2024.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
)
SELECT CAST(year(l.order_date) AS INTEGER) AS year, CAST(month(l.order_date) AS INTEGER) AS month, p.category,
       round(sum(l.line_total), 2) AS sales_revenue
FROM lines l JOIN products p ON l.product_id = p.product_id
WHERE l.order_date BETWEEN DATE '2022-01-01' AND DATE '2025-01-01' AND year(l.order_date) = 2024
GROUP BY 1, 2, 3
