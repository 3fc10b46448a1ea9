-- Monthly revenue per catalog category for the twelve months of 2024, empty months as zero, with month-on-month change.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
),
cats AS (SELECT DISTINCT category FROM products),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
rev AS (
  SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, p.category, sum(l.line_total) AS r
  FROM lines l JOIN products p ON l.product_id = p.product_id
  WHERE l.order_date >= DATE '2024-01-01' AND l.order_date < DATE '2025-01-01'
  GROUP BY 1, 2
),
grid AS (
  SELECT m.month, c.category, CAST(coalesce(rev.r, 0) AS DECIMAL(22,2)) AS sales_revenue
  FROM months m CROSS JOIN cats c
  LEFT JOIN rev ON rev.month = m.month AND rev.category IS NOT DISTINCT FROM c.category
)
SELECT month, category, sales_revenue,
       lag(sales_revenue) OVER (PARTITION BY category ORDER BY month) AS prev_revenue,
       CASE WHEN lag(sales_revenue) OVER (PARTITION BY category ORDER BY month) IS NULL
              OR lag(sales_revenue) OVER (PARTITION BY category ORDER BY month) = 0 THEN NULL
            ELSE 100.0 * CAST(sales_revenue - lag(sales_revenue) OVER (PARTITION BY category ORDER BY month) AS DOUBLE)
                 / CAST(lag(sales_revenue) OVER (PARTITION BY category ORDER BY month) AS DOUBLE) END AS change_pct
FROM grid
