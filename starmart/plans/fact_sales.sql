-- Order lines with a header, the header's fields and the order total rolled up from the lines.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
),
totals AS (
  SELECT order_id, sum(line_total) AS s FROM lines GROUP BY order_id
)
SELECT l.order_item_id, l.order_id, l.customer_id, l.store_id, l.order_date, l.product_id,
       l.quantity, l.unit_price, l.line_total,
       CAST(round((t.s - round(t.s * 0.05, 2)) * 1.07 + 9.99, 2) AS DECIMAL(12,2)) AS order_total,
       l.status, l.payment_method
FROM lines l JOIN totals t ON l.order_id = t.order_id
