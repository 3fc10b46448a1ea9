-- Monthly activity and revenue of customers grouped by the month of their first purchase.
WITH l AS (
  SELECT h.customer_id, date_trunc('month', h.order_date) AS month, i.line_total
  FROM sales_order_items i JOIN (SELECT DISTINCT * FROM sales_orders) h ON h.order_id = i.order_id
  WHERE h.customer_id IS NOT NULL AND h.order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM l GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1)
SELECT CAST(c.cohort AS DATE) AS cohort_month, CAST(date_diff('month', c.cohort, l.month) AS INT) AS months_since, any_value(s.n) AS cohort_size,
  count(DISTINCT l.customer_id) AS active_customers, count(DISTINCT l.customer_id) / any_value(s.n) AS retention,
  CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(22, 2)) AS revenue
FROM l JOIN c USING (customer_id) JOIN sizes s ON s.cohort = c.cohort GROUP BY c.cohort, l.month
