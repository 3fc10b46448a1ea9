-- Demonstration claims, 4 for three customers: customers and products take turns, every 7th claim pays nothing, every 11th half.
WITH c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k FROM customers),
p AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS k FROM products),
r AS (SELECT unnest(range(1, 4 * (SELECT count(*) FROM customers) // 3 + 1)) AS n)
SELECT 'CLM-' || CASE WHEN n < 100000000 THEN lpad(CAST(n AS VARCHAR), 8, '0') ELSE CAST(n AS VARCHAR) END AS claim_id,
  customer_id, product_id, DATE '2022-01-01' + CAST(n % 1096 AS INT) AS claim_date,
  ['Premature wear', 'Puncture', 'Defect', 'Sidewall', 'Other'][n % 5 + 1] AS claim_reason,
  ['Approved', 'Denied', 'Approved', 'Partial credit', 'Denied'][n % 5 + 1] AS resolution,
  CAST((50 + n % 300) * CASE WHEN n % 7 = 0 THEN 0 WHEN n % 11 = 0 THEN 0.5 ELSE 1 END AS DECIMAL(12, 2)) AS reimbursed_amount
FROM r JOIN c ON c.k = 1 + n % (SELECT count(*) FROM customers) JOIN p ON p.k = 1 + n % (SELECT count(*) FROM products)
