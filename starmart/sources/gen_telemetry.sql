-- Demonstration readings, 200 for three customers: customers and products take turns, all values cycle on n.
WITH c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k FROM customers),
p AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS k FROM products),
r AS (SELECT unnest(range(1, 200 * (SELECT count(*) FROM customers) // 3 + 1)) AS n)
SELECT 'TEL-' || CASE WHEN n < 1000000000 THEN lpad(CAST(n AS VARCHAR), 9, '0') ELSE CAST(n AS VARCHAR) END AS telemetry_id,
  customer_id, product_id, TIMESTAMP '2022-01-01' + to_hours(CAST(n % 26304 AS INT)) AS reading_ts, CAST(10 + n % 90 AS INT) AS miles,
  CAST(15 + n % 70 AS DECIMAL(6, 2)) AS avg_speed_mph, CAST(-10 + n % 120 AS DECIMAL(6, 2)) AS ambient_temp_f,
  ['Dry', 'Wet', 'Snow', 'Ice', 'Off-road'][n % 5 + 1] AS road_condition,
  CAST(12 - 0.2 * (n % 10) AS DECIMAL(6, 2)) AS tread_depth_32nds, CAST(33 + 0.3 * (n % 10) AS DECIMAL(6, 2)) AS tire_pressure_psi,
  ['front_left', 'front_right', 'rear_left', 'rear_right'][n % 4 + 1] AS location
FROM r JOIN c ON c.k = 1 + n % (SELECT count(*) FROM customers) JOIN p ON p.k = 1 + n % (SELECT count(*) FROM products)
