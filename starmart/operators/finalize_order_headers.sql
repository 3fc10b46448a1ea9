-- Distinct order headers with amounts rolled up from their lines; headers without lines keep zeros.
WITH h AS (SELECT DISTINCT * FROM sales_orders),
s AS (SELECT order_id, sum(line_total) AS s FROM sales_order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT h.order_id, h.customer_id, h.store_id, h.order_date,
       CASE WHEN s.order_id IS NULL THEN 0.00 ELSE CAST(s.s AS DECIMAL(12,2)) END AS subtotal,
       CASE WHEN s.order_id IS NULL THEN 0.00 ELSE CAST(round(s.s * 0.05, 2) AS DECIMAL(12,2)) END AS discount,
       CASE WHEN s.order_id IS NULL THEN 0.00 ELSE CAST(round((s.s - round(s.s * 0.05, 2)) * 0.07, 2) AS DECIMAL(12,2)) END AS tax,
       CASE WHEN s.order_id IS NULL THEN 0.00 ELSE 9.99 END AS shipping,
       CASE WHEN s.order_id IS NULL THEN 0.00 ELSE CAST(round((s.s - round(s.s * 0.05, 2)) * 1.07 + 9.99, 2) AS DECIMAL(12,2)) END AS total,
       h.payment_method, h.status
FROM h LEFT JOIN s ON h.order_id = s.order_id
