-- Products bought together, with the orders holding both and the lift over chance.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
),
b AS (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
pp AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT t.product_a, t.product_b, t.orders_together, pa.orders AS orders_a, pb.orders AS orders_b,
       CAST(t.orders_together AS DOUBLE) * n.n / (CAST(pa.orders AS DOUBLE) * pb.orders) AS lift
FROM t JOIN pp pa ON t.product_a = pa.product_id JOIN pp pb ON t.product_b = pb.product_id CROSS JOIN n
