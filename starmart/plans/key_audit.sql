-- NULL keys, repeated key values and extra rows for them, per raw table.
SELECT 'products' AS table_name, count(*) FILTER (WHERE product_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS duplicate_keys,
       count(*) - count(DISTINCT product_id) - count(*) FILTER (WHERE product_id IS NULL) AS duplicate_rows FROM products
UNION ALL
SELECT 'stores' AS table_name, count(*) FILTER (WHERE store_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT store_id FROM stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1)) AS duplicate_keys,
       count(*) - count(DISTINCT store_id) - count(*) FILTER (WHERE store_id IS NULL) AS duplicate_rows FROM stores
UNION ALL
SELECT 'customers' AS table_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_keys,
       count(*) - count(DISTINCT customer_id) - count(*) FILTER (WHERE customer_id IS NULL) AS duplicate_rows FROM customers
UNION ALL
SELECT 'sales_orders' AS table_name, count(*) FILTER (WHERE order_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS duplicate_keys,
       count(*) - count(DISTINCT order_id) - count(*) FILTER (WHERE order_id IS NULL) AS duplicate_rows FROM sales_orders
UNION ALL
SELECT 'sales_order_items' AS table_name, count(*) FILTER (WHERE order_item_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT order_item_id FROM sales_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1)) AS duplicate_keys,
       count(*) - count(DISTINCT order_item_id) - count(*) FILTER (WHERE order_item_id IS NULL) AS duplicate_rows FROM sales_order_items
UNION ALL
SELECT 'tire_telemetry' AS table_name, count(*) FILTER (WHERE telemetry_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT telemetry_id FROM tire_telemetry WHERE telemetry_id IS NOT NULL GROUP BY telemetry_id HAVING count(*) > 1)) AS duplicate_keys,
       count(*) - count(DISTINCT telemetry_id) - count(*) FILTER (WHERE telemetry_id IS NULL) AS duplicate_rows FROM tire_telemetry
UNION ALL
SELECT 'warranty_claims' AS table_name, count(*) FILTER (WHERE claim_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT claim_id FROM warranty_claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1)) AS duplicate_keys,
       count(*) - count(DISTINCT claim_id) - count(*) FILTER (WHERE claim_id IS NULL) AS duplicate_rows FROM warranty_claims
UNION ALL
SELECT 'service_events' AS table_name, count(*) FILTER (WHERE service_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT service_id FROM service_events WHERE service_id IS NOT NULL GROUP BY service_id HAVING count(*) > 1)) AS duplicate_keys,
       count(*) - count(DISTINCT service_id) - count(*) FILTER (WHERE service_id IS NULL) AS duplicate_rows FROM service_events
