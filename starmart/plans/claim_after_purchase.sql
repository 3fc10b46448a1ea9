-- For each claim, the customer's first purchase date of that product and the days since it.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
),
f AS (SELECT customer_id, product_id, min(order_date) AS first_purchase_date FROM lines GROUP BY 1, 2)
SELECT c.claim_id, f.first_purchase_date, CAST(c.claim_date - f.first_purchase_date AS INTEGER) AS days_since_purchase
FROM warranty_claims c LEFT JOIN f ON c.customer_id = f.customer_id AND c.product_id = f.product_id
WHERE c.customer_id IS NOT NULL AND c.product_id IS NOT NULL
