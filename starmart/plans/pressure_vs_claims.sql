-- Correlation across products of mean tire pressure with claim rate, and the slope of rate on pressure.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
),
o AS (SELECT product_id, count(DISTINCT order_id) AS orders FROM lines GROUP BY product_id),
c AS (SELECT product_id, count(*) AS claims FROM warranty_claims GROUP BY product_id),
rate AS (SELECT p.product_id, CAST(p.msrp AS DOUBLE) AS msrp, 100.0 * coalesce(c.claims, 0) / o.orders AS rate
         FROM products p JOIN o ON p.product_id = o.product_id LEFT JOIN c ON p.product_id = c.product_id),
r AS (SELECT DISTINCT * FROM tire_telemetry),
pr AS (SELECT product_id, avg(CAST(tire_pressure_psi AS DOUBLE)) AS pressure FROM r WHERE tire_pressure_psi IS NOT NULL GROUP BY product_id),
j AS (SELECT rate.rate, pr.pressure FROM rate JOIN pr ON rate.product_id = pr.product_id)
SELECT count(*) AS products,
       CASE WHEN stddev_pop(pressure) * stddev_pop(rate) = 0 THEN NULL ELSE covar_pop(pressure, rate) / (stddev_pop(pressure) * stddev_pop(rate)) END AS pearson_r,
       CASE WHEN var_pop(pressure) = 0 THEN NULL ELSE regr_slope(rate, pressure) END AS slope
FROM j
