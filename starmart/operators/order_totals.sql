-- Subtotal, discount, tax, shipping and total per order id found on the lines.
WITH s AS (SELECT order_id, sum(line_total) AS s FROM sales_order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id,
       CAST(s AS DECIMAL(12,2)) AS subtotal,
       CAST(round(s * 0.05, 2) AS DECIMAL(12,2)) AS discount,
       CAST(round((s - round(s * 0.05, 2)) * 0.07, 2) AS DECIMAL(12,2)) AS tax,
       CAST(9.99 AS DECIMAL(12,2)) AS shipping,
       CAST(round((s - round(s * 0.05, 2)) * 1.07 + 9.99, 2) AS DECIMAL(12,2)) AS total
FROM s
