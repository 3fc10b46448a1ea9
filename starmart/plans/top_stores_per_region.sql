-- The three highest-revenue stores of each region in 2024.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
),
r AS (SELECT s.region, s.store_id, s.store_name, coalesce(sum(l.line_total), 0) AS revenue
      FROM lines l JOIN stores s ON l.store_id = s.store_id WHERE year(l.order_date) = 2024
      GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY revenue DESC, store_id) AS position FROM r)
SELECT region, CAST(position AS INTEGER) AS position, store_id, store_name, revenue FROM k WHERE position <= 3
