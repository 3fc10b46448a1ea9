-- Stored row count of the eight core tables and the calendar.
SELECT 'products' AS table_name, count(*) AS rows FROM products UNION ALL
SELECT 'stores', count(*) FROM stores UNION ALL
SELECT 'customers', count(*) FROM customers UNION ALL
SELECT 'sales_orders', count(*) FROM sales_orders UNION ALL
SELECT 'sales_order_items', count(*) FROM sales_order_items UNION ALL
SELECT 'tire_telemetry', count(*) FROM tire_telemetry UNION ALL
SELECT 'warranty_claims', count(*) FROM warranty_claims UNION ALL
SELECT 'service_events', count(*) FROM service_events UNION ALL
SELECT 'calendar', CAST(1097 AS BIGINT)
