-- Units sold, claims and reimbursement per model and category, with claims per thousand units and cost per unit.
WITH headers AS (SELECT DISTINCT * FROM sales_orders),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
         h.customer_id, h.store_id, h.order_date, h.status, h.payment_method
  FROM sales_order_items i JOIN headers h ON i.order_id = h.order_id
),
u AS (SELECT product_id, sum(quantity) AS units FROM lines GROUP BY product_id),
c AS (SELECT product_id, count(*) AS claims, sum(reimbursed_amount) AS paid FROM warranty_claims GROUP BY product_id),
m AS (SELECT p.model_name, p.category, CAST(coalesce(sum(u.units), 0) AS BIGINT) AS units_sold,
             CAST(coalesce(sum(c.claims), 0) AS BIGINT) AS claims, coalesce(sum(c.paid), 0) AS reimbursed
      FROM products p LEFT JOIN u ON p.product_id = u.product_id LEFT JOIN c ON p.product_id = c.product_id
      GROUP BY 1, 2)
SELECT model_name, category, units_sold, claims, reimbursed,
       CASE WHEN units_sold = 0 THEN NULL ELSE claims * 1000.0 / units_sold END AS claims_per_1000_units,
       CASE WHEN units_sold = 0 THEN NULL ELSE CAST(reimbursed AS DOUBLE) / units_sold END AS reimbursed_per_unit
FROM m
