-- Dangling references per documented relationship; NULL is not an orphan.
SELECT 'sales_orders.customer_id -> customers.customer_id' AS relationship, count(*) AS orphans FROM sales_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'sales_orders.store_id -> stores.store_id' AS relationship, count(*) AS orphans FROM sales_orders WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'sales_order_items.order_id -> sales_orders.order_id' AS relationship, count(*) AS orphans FROM sales_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'sales_order_items.product_id -> products.product_id' AS relationship, count(*) AS orphans FROM sales_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'tire_telemetry.customer_id -> customers.customer_id' AS relationship, count(*) AS orphans FROM tire_telemetry WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'tire_telemetry.product_id -> products.product_id' AS relationship, count(*) AS orphans FROM tire_telemetry WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'warranty_claims.customer_id -> customers.customer_id' AS relationship, count(*) AS orphans FROM warranty_claims WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'warranty_claims.product_id -> products.product_id' AS relationship, count(*) AS orphans FROM warranty_claims WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'service_events.customer_id -> customers.customer_id' AS relationship, count(*) AS orphans FROM service_events WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'service_events.product_id -> products.product_id' AS relationship, count(*) AS orphans FROM service_events WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'service_events.store_id -> stores.store_id' AS relationship, count(*) AS orphans FROM service_events WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
