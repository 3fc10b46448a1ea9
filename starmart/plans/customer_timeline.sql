-- Orders, visits and claims numbered per customer in order of time.
WITH e AS (
  SELECT customer_id, 0 AS place, 'order' AS event_type, order_id AS event_id, order_date AS event_date, status AS detail
  FROM (SELECT DISTINCT * FROM sales_orders)
  UNION ALL SELECT customer_id, 1, 'service', service_id, service_date, service_type FROM service_events
  UNION ALL SELECT customer_id, 2, 'claim', claim_id, claim_date, claim_reason FROM warranty_claims),
n AS (
  SELECT *, row_number() OVER w AS event_no, lag(event_date) OVER w AS previous FROM e WHERE customer_id IS NOT NULL AND event_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY event_date, place, event_id))
SELECT customer_id, event_no, event_type, event_id, event_date, detail, CAST(event_date - previous AS INT) AS days_since_previous,
  CAST(min(CASE WHEN event_type = 'claim' THEN event_date END) OVER (
    PARTITION BY customer_id ORDER BY event_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - event_date AS INT) AS days_to_next_claim
FROM n
