-- Every (table, row id, column) whose reference names a missing parent.
SELECT DISTINCT * FROM (
SELECT 'sales_orders' AS table_name, order_id AS row_id, 'customer_id' AS column_name, customer_id AS missing_value FROM sales_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'sales_orders' AS table_name, order_id AS row_id, 'store_id' AS column_name, store_id AS missing_value FROM sales_orders WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'sales_order_items' AS table_name, order_item_id AS row_id, 'order_id' AS column_name, order_id AS missing_value FROM sales_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'sales_order_items' AS table_name, order_item_id AS row_id, 'product_id' AS column_name, product_id AS missing_value FROM sales_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'tire_telemetry' AS table_name, telemetry_id AS row_id, 'customer_id' AS column_name, customer_id AS missing_value FROM tire_telemetry WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'tire_telemetry' AS table_name, telemetry_id AS row_id, 'product_id' AS column_name, product_id AS missing_value FROM tire_telemetry WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'warranty_claims' AS table_name, claim_id AS row_id, 'customer_id' AS column_name, customer_id AS missing_value FROM warranty_claims WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'warranty_claims' AS table_name, claim_id AS row_id, 'product_id' AS column_name, product_id AS missing_value FROM warranty_claims WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'service_events' AS table_name, service_id AS row_id, 'customer_id' AS column_name, customer_id AS missing_value FROM service_events WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'service_events' AS table_name, service_id AS row_id, 'product_id' AS column_name, product_id AS missing_value FROM service_events WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'service_events' AS table_name, service_id AS row_id, 'store_id' AS column_name, store_id AS missing_value FROM service_events WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
)
