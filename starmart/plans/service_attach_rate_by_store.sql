-- Share of each store's orders followed by a service visit of the same customer at the same store within 90 days.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
),
o AS (SELECT DISTINCT order_id, customer_id, store_id, order_date FROM lines
      WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND order_date + 90 <= (SELECT max(service_date) FROM service_events)),
a AS (SELECT DISTINCT o.order_id FROM o JOIN service_events s
        ON s.customer_id = o.customer_id AND s.store_id = o.store_id
       AND s.service_date BETWEEN o.order_date AND o.order_date + 90)
SELECT o.store_id, count(*) AS orders, count(a.order_id) AS attached_orders,
       CAST(((20000 * count(a.order_id) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(12,2)) AS attach_rate_pct
FROM o LEFT JOIN a ON o.order_id = a.order_id GROUP BY o.store_id
