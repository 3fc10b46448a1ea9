-- Sales measures by ISO weekday; sales outside the calendar under NULL.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
)
SELECT CASE WHEN l.order_date BETWEEN DATE '2022-01-01' AND DATE '2025-01-01' THEN CAST(isodow(l.order_date) AS INTEGER) END AS day_of_week,
       CASE WHEN l.order_date BETWEEN DATE '2022-01-01' AND DATE '2025-01-01' THEN strftime(l.order_date, '%a') END AS day_name, sum(l.line_total) AS sales_revenue, CAST(sum(l.quantity) AS BIGINT) AS quantity_sold, count(DISTINCT l.order_id) AS orders_count, CAST(sum(l.line_total) AS DOUBLE) / nullif(count(DISTINCT l.order_id), 0) AS avg_order_value
FROM lines l GROUP BY 1, 2
