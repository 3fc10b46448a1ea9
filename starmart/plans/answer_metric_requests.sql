-- Three saved questions as of 2025-01-01: the last 12 months, the last 90 days, and all sales.
WITH l AS (
  SELECT i.order_id, i.quantity, i.line_total, h.order_date, p.category, s.region, s.state
  FROM sales_order_items i JOIN (SELECT DISTINCT * FROM sales_orders) h ON h.order_id = i.order_id
  LEFT JOIN products p ON p.product_id = i.product_id LEFT JOIN stores s ON s.store_id = h.store_id),
g AS (
  SELECT 'year' AS request, CAST(year(order_date) AS VARCHAR) AS dim_1, CAST(month(order_date) AS VARCHAR) AS dim_2, category AS dim_3,
    sum(line_total) AS revenue, sum(quantity) AS units, count(DISTINCT order_id) AS orders
  FROM l WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01' GROUP BY ALL
  UNION ALL
  SELECT 'quarter', region, state, NULL, sum(line_total), sum(quantity), count(DISTINCT order_id)
  FROM l WHERE order_date >= DATE '2024-10-03' AND order_date < DATE '2025-01-01' GROUP BY ALL
  UNION ALL
  SELECT 'all', NULL, NULL, NULL, sum(line_total), sum(quantity), count(DISTINCT order_id) FROM l)
SELECT request, dim_1, dim_2, dim_3, 'total_revenue' AS measure, CAST(revenue AS DOUBLE) AS value FROM g WHERE request != 'quarter'
UNION ALL SELECT request, dim_1, dim_2, dim_3, 'distinct_orders', CAST(orders AS DOUBLE) FROM g WHERE request != 'quarter'
UNION ALL SELECT request, dim_1, dim_2, dim_3, 'total_units', CAST(units AS DOUBLE) FROM g WHERE request != 'year'
UNION ALL SELECT request, dim_1, dim_2, dim_3, 'average_order_value', CAST(revenue AS DOUBLE) / orders FROM g WHERE request != 'year'
