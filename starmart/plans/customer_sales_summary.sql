-- Orders, revenue and first and last order date per buying customer, and whether the account exists.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
)
SELECT l.customer_id, count(DISTINCT l.order_id) AS orders, sum(l.line_total) AS revenue,
       min(l.order_date) AS first_order_date, max(l.order_date) AS last_order_date,
       l.customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS known_customer
FROM lines l WHERE l.customer_id IS NOT NULL GROUP BY l.customer_id
