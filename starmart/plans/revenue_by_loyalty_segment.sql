-- Revenue, orders and buying customers by loyalty tier and segment.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
)
SELECT c.loyalty_tier, c.segment, sum(l.line_total) AS revenue, count(DISTINCT l.order_id) AS orders,
       count(DISTINCT l.customer_id) AS customers
FROM lines l LEFT JOIN customers c ON l.customer_id = c.customer_id GROUP BY 1, 2
