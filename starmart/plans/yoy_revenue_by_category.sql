-- Yearly revenue per category with the previous year's revenue and the change in percent.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
),
y AS (SELECT p.category, CAST(year(l.order_date) AS INTEGER) AS year, coalesce(sum(l.line_total), 0) AS revenue
      FROM lines l JOIN products p ON l.product_id = p.product_id WHERE l.order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE 100.0 * CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS yoy_pct
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1
