-- For each claim, the first day its customer's tires of that product read below 28.00 psi on or before the claim, and the lead.
WITH f AS (SELECT customer_id, product_id, min(CAST(reading_ts AS DATE)) AS first_low FROM tire_telemetry
           WHERE tire_pressure_psi < 28.00 AND tire_pressure_psi > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT c.claim_id, c.customer_id, c.product_id, c.claim_date,
       CASE WHEN f.first_low <= c.claim_date THEN f.first_low END AS first_low_pressure_date,
       CAST(CASE WHEN f.first_low <= c.claim_date THEN c.claim_date - f.first_low END AS INTEGER) AS lead_days
FROM warranty_claims c LEFT JOIN f ON c.customer_id = f.customer_id AND c.product_id = f.product_id
WHERE c.customer_id IS NOT NULL AND c.product_id IS NOT NULL AND c.claim_date IS NOT NULL
