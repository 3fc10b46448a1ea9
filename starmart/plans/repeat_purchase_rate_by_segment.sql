-- Share of each segment's buying customers who order again within 365 days of their first order.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
),
d AS (SELECT DISTINCT customer_id, order_date FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first FROM d GROUP BY customer_id
      HAVING min(order_date) + 365 <= (SELECT max(order_date) FROM d)),
r AS (SELECT DISTINCT d.customer_id FROM d JOIN f ON d.customer_id = f.customer_id
      WHERE d.order_date > f.first AND d.order_date <= f.first + 365)
SELECT c.segment, count(*) AS buying_customers, count(r.customer_id) AS repeat_customers,
       CAST(((20000 * count(r.customer_id) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(12,2)) AS repeat_rate_pct
FROM f LEFT JOIN r ON f.customer_id = r.customer_id LEFT JOIN customers c ON f.customer_id = c.customer_id
GROUP BY c.segment
