-- Row counts of the nine demonstration tables around the given customers, stores and products.
WITH c AS (SELECT count(*) AS c FROM customers),
o AS (SELECT unnest(range(1, 20 * (SELECT c FROM c) + 1)) AS n)
SELECT 'calendar' AS table_name, date_diff('day', DATE '2022-01-01', DATE '2025-01-01') + 1 AS rows
UNION ALL SELECT 'customers', c FROM c
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'sales_order_items', CAST(sum(1 + n % 6) AS BIGINT) FROM o WHERE n % 53 != 0 OR n % 97 = 0
UNION ALL SELECT 'sales_orders', 20 * c FROM c
UNION ALL SELECT 'service_events', 20 * c // 3 FROM c
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'tire_telemetry', 200 * c // 3 FROM c
UNION ALL SELECT 'warranty_claims', 4 * c // 3 FROM c
