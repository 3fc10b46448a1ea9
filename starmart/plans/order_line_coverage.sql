-- Per header status: headers, headers without lines, and lines carried.
WITH h AS (SELECT DISTINCT * FROM sales_orders),
n AS (SELECT order_id, count(*) AS lines FROM sales_order_items GROUP BY order_id)
SELECT h.status, count(*) AS headers, count(*) FILTER (WHERE n.lines IS NULL) AS headers_without_lines,
       CAST(coalesce(sum(n.lines), 0) AS BIGINT) AS lines
FROM h LEFT JOIN n ON h.order_id = n.order_id GROUP BY h.status
