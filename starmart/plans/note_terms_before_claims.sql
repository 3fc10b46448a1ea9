-- Share of visits followed by a claim within 90 days, per word of their notes, against all visits with notes.
WITH v AS (
  SELECT notes, EXISTS (SELECT 1 FROM warranty_claims w WHERE w.customer_id = s.customer_id AND w.product_id = s.product_id
    AND w.claim_date BETWEEN s.service_date + 1 AND s.service_date + 90) AS followed
  FROM service_events s WHERE notes IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND service_date IS NOT NULL),
t AS (
  SELECT unnest(list_distinct(list_transform(regexp_extract_all(notes, '[\p{L}\p{Nd}]+'), lambda x: lower(x)))) AS term, followed FROM v)
SELECT term, count(*) AS visits, count(*) FILTER (followed) AS visits_with_claim,
  count(*) FILTER (followed) / count(*) / nullif((SELECT avg(CAST(followed AS INT)) FROM v), 0) AS lift
FROM t GROUP BY term
