-- Demonstration service visits, 20 for three customers: customers, products and stores take turns.
WITH c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k FROM customers),
p AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS k FROM products),
s AS (SELECT store_id, row_number() OVER (ORDER BY store_id) AS k FROM stores),
r AS (SELECT unnest(range(1, 20 * (SELECT count(*) FROM customers) // 3 + 1)) AS n)
SELECT 'SVC-' || CASE WHEN n < 100000000 THEN lpad(CAST(n AS VARCHAR), 8, '0') ELSE CAST(n AS VARCHAR) END AS service_id,
  customer_id, product_id, DATE '2022-01-01' + CAST(n % 1096 AS INT) AS service_date,
  ['Rotation', 'Balance', 'Alignment', 'Repair'][n % 4 + 1] AS service_type, store_id, CAST(NULL AS VARCHAR) AS notes
FROM r JOIN c ON c.k = 1 + n % (SELECT count(*) FROM customers) JOIN p ON p.k = 1 + n % (SELECT count(*) FROM products)
JOIN s ON s.k = 1 + n % (SELECT count(*) FROM stores)
