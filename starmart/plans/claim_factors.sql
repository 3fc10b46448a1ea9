-- Correlation of each product's claim rate with seven candidate factors.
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
f AS (SELECT product_id, avg(CAST(tire_pressure_psi AS DOUBLE)) AS tire_pressure_psi, avg(CAST(tread_depth_32nds AS DOUBLE)) AS tread_depth_32nds,
             avg(CAST(avg_speed_mph AS DOUBLE)) AS avg_speed_mph, avg(CAST(ambient_temp_f AS DOUBLE)) AS ambient_temp_f,
             avg(CAST(miles AS DOUBLE)) AS miles
      FROM r GROUP BY product_id),
sv AS (SELECT product_id, count(*) AS n FROM service_events GROUP BY product_id),
x AS (SELECT rate.rate, f.tire_pressure_psi, f.tread_depth_32nds, f.avg_speed_mph, f.ambient_temp_f, f.miles,
             CAST(coalesce(sv.n, 0) AS DOUBLE) AS service_count, rate.msrp
      FROM rate LEFT JOIN f ON rate.product_id = f.product_id LEFT JOIN sv ON rate.product_id = sv.product_id),
u AS (
  SELECT 'tire_pressure_psi' AS factor, tire_pressure_psi AS v, rate FROM x UNION ALL
  SELECT 'tread_depth_32nds', tread_depth_32nds, rate FROM x UNION ALL
  SELECT 'avg_speed_mph', avg_speed_mph, rate FROM x UNION ALL
  SELECT 'ambient_temp_f', ambient_temp_f, rate FROM x UNION ALL
  SELECT 'miles', miles, rate FROM x UNION ALL
  SELECT 'service_count', service_count, rate FROM x UNION ALL
  SELECT 'msrp', msrp, rate FROM x
),
names AS (SELECT * FROM (VALUES ('tire_pressure_psi'), ('tread_depth_32nds'), ('avg_speed_mph'), ('ambient_temp_f'), ('miles'), ('service_count'), ('msrp')) t(factor)),
agg AS (SELECT factor, count(v) AS products,
          CASE WHEN stddev_pop(v) * stddev_pop(CASE WHEN v IS NOT NULL THEN rate END) = 0 THEN NULL
               ELSE covar_pop(v, rate) / (stddev_pop(v) * stddev_pop(CASE WHEN v IS NOT NULL THEN rate END)) END AS pearson_r
        FROM u GROUP BY factor)
SELECT names.factor, coalesce(agg.products, 0) AS products, agg.pearson_r FROM names LEFT JOIN agg ON names.factor = agg.factor
