-- Demonstration order lines: round-robin customers, stores and dates, hash-picked products, quantities and prices.
WITH c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k FROM customers),
s AS (SELECT store_id, row_number() OVER (ORDER BY store_id) AS k FROM stores),
p AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS k FROM products),
o AS (
  SELECT n, 'ORD-' || CASE WHEN n < 100000000 THEN lpad(CAST(n AS VARCHAR), 8, '0') ELSE CAST(n AS VARCHAR) END AS order_id
  FROM (SELECT unnest(range(1, 20 * (SELECT count(*) FROM customers) + 1)) AS n) WHERE n % 53 != 0 OR n % 97 = 0),
l AS (
  SELECT n, r, order_id,
    CAST('0x' || substr(md5(order_id || '-' || r), 1, 15) AS BIGINT) % (SELECT count(*) FROM products) + 1 AS pick,
    CAST(1 + CAST('0x' || substr(md5(order_id || '-q-' || r), 1, 15) AS BIGINT) % 4 AS INT) AS quantity,
    CAST(80 + CAST('0x' || substr(md5(order_id || '-p-' || r), 1, 15) AS BIGINT) % 180 AS DECIMAL(12, 2)) AS unit_price
  FROM (SELECT n, order_id, unnest(range(0, n % 6 + 1)) AS r FROM o))
SELECT row_number() OVER (ORDER BY l.n, l.r) AS line_no, l.order_id, c.customer_id, s.store_id,
  DATE '2022-01-01' + CAST(l.n % 1096 AS INT) AS order_date, p.product_id, l.quantity, l.unit_price,
  CAST(l.quantity * l.unit_price AS DECIMAL(12, 2)) AS line_total
FROM l JOIN c ON c.k = 1 + l.n % (SELECT count(*) FROM customers) JOIN s ON s.k = 1 + l.n % (SELECT count(*) FROM stores) JOIN p ON p.k = l.pick
