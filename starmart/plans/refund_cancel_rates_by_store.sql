-- Order count and cancellation and refund rates per store id on the headers.
WITH h AS (SELECT DISTINCT * FROM sales_orders),
g AS (SELECT store_id, count(*) AS orders, count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
             count(*) FILTER (WHERE status = 'Refunded') AS refunded FROM h GROUP BY store_id)
SELECT g.store_id, s.store_name, g.orders, g.cancelled, g.refunded,
       CAST(((20000 * g.cancelled + g.orders) // (2 * g.orders)) * 0.01 AS DECIMAL(12,2)) AS cancel_rate_pct,
       CAST(((20000 * g.refunded + g.orders) // (2 * g.orders)) * 0.01 AS DECIMAL(12,2)) AS refund_rate_pct
FROM g LEFT JOIN stores s ON g.store_id = s.store_id
