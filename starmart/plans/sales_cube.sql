-- The four sales measures for every depth of the paths year > month, category > model and region > state.
WITH l AS (
  SELECT i.order_id, i.quantity, i.line_total, year(h.order_date) AS order_year, month(h.order_date) AS order_month,
    p.category AS product_category, p.model_name AS product_model, s.region AS store_region, s.state AS store_state
  FROM sales_order_items i JOIN (SELECT DISTINCT * FROM sales_orders) h ON h.order_id = i.order_id
  LEFT JOIN products p ON p.product_id = i.product_id LEFT JOIN stores s ON s.store_id = h.store_id)
SELECT 2 - grouping(order_year) - grouping(order_month) AS time_depth,
  2 - grouping(product_category) - grouping(product_model) AS product_depth,
  2 - grouping(store_region) - grouping(store_state) AS store_depth,
  order_year, order_month, product_category, product_model, store_region, store_state,
  sum(line_total) AS total_revenue, sum(quantity) AS total_units, count(DISTINCT order_id) AS distinct_orders,
  CAST(sum(line_total) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value
FROM l
GROUP BY ROLLUP (order_year, order_month), ROLLUP (product_category, product_model), ROLLUP (store_region, store_state)
HAVING count(*) > 0
