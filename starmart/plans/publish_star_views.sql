-- Row count of each published star-schema view.
WITH h AS (SELECT DISTINCT * FROM sales_orders),
lines AS (SELECT i.* , h.order_date FROM sales_order_items i JOIN h ON i.order_id = h.order_id),
r AS (SELECT DISTINCT * FROM tire_telemetry)
SELECT 'dim_date' AS view_name, CAST(1097 AS BIGINT) AS rows UNION ALL
SELECT 'dim_product', count(*) FROM products UNION ALL
SELECT 'dim_customer', count(*) FROM customers UNION ALL
SELECT 'dim_store', count(*) FROM stores UNION ALL
SELECT 'fact_sales', count(*) FROM lines UNION ALL
SELECT 'fact_telemetry', count(*) FROM r UNION ALL
SELECT 'fact_warranty_claim', count(*) FROM warranty_claims UNION ALL
SELECT 'fact_service', count(*) FROM service_events UNION ALL
SELECT 'v_monthly_sales_by_category', count(*) FROM (
  SELECT DISTINCT year(l.order_date), month(l.order_date), p.category FROM lines l JOIN products p ON l.product_id = p.product_id
  WHERE l.order_date BETWEEN DATE '2022-01-01' AND DATE '2025-01-01') UNION ALL
SELECT 'v_claim_rate_by_model', count(*) FROM products UNION ALL
SELECT 'v_tread_wear_trend', count(*) FROM (
  SELECT DISTINCT p.model_name, p.category, date_trunc('month', r.reading_ts) FROM r JOIN products p ON r.product_id = p.product_id)
