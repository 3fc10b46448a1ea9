-- Paid claims without a fitted tire, above list price, denied, or soon after another paid one.
WITH paid AS (SELECT * FROM warranty_claims WHERE reimbursed_amount > 0),
f AS (
  SELECT c.*, p.msrp,
    (SELECT count(*) FROM tire_mounts m WHERE m.customer_id = c.customer_id AND m.product_id = c.product_id
      AND m.mounted_on <= c.claim_date AND (m.removed_on IS NULL OR m.removed_on >= c.claim_date)) AS tires_fitted,
    EXISTS (SELECT 1 FROM paid o WHERE o.customer_id = c.customer_id AND o.product_id = c.product_id
      AND (o.claim_date BETWEEN c.claim_date - 30 AND c.claim_date - 1 OR (o.claim_date = c.claim_date AND o.claim_id < c.claim_id))) AS repeated
  FROM paid c LEFT JOIN products p ON p.product_id = c.product_id),
g AS (
  SELECT claim_id, customer_id, product_id, claim_date, reimbursed_amount, tires_fitted, tires_fitted = 0 AS not_fitted,
    coalesce(tires_fitted > 0 AND reimbursed_amount > tires_fitted * msrp, false) AS over_value,
    coalesce(lower(trim(resolution)) = 'denied', false) AS paid_though_denied, repeated
  FROM f)
SELECT * FROM g WHERE not_fitted OR over_value OR paid_though_denied OR repeated
