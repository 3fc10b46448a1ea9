-- For each claim, the service visits for the same customer and product in the 30 days up to it.
SELECT c.claim_id, count(s.service_id) AS prior_visits, max(s.service_date) AS last_visit_date
FROM warranty_claims c LEFT JOIN service_events s
  ON s.customer_id = c.customer_id AND s.product_id = c.product_id
 AND s.service_date BETWEEN c.claim_date - 30 AND c.claim_date
WHERE c.customer_id IS NOT NULL AND c.product_id IS NOT NULL AND c.claim_date IS NOT NULL
GROUP BY c.claim_id
