-- Share of customer-product pairs with a claim, by the road condition the pair reads most often.
WITH r AS (SELECT DISTINCT * FROM tire_telemetry WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT customer_id, product_id, lower(trim(road_condition)) AS road, count(*) AS cnt FROM r
      WHERE road_condition IS NOT NULL AND length(trim(road_condition)) > 0 GROUP BY 1, 2, 3),
d AS (SELECT *, row_number() OVER (PARTITION BY customer_id, product_id ORDER BY cnt DESC, road) AS rn FROM n),
c AS (SELECT DISTINCT customer_id, product_id FROM warranty_claims WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
SELECT d.road AS road_condition, count(*) AS pairs, count(c.customer_id) AS claimed_pairs,
       CAST(((20000 * count(c.customer_id) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(12,2)) AS claim_rate_pct
FROM d LEFT JOIN c ON d.customer_id = c.customer_id AND d.product_id = c.product_id
WHERE d.rn = 1 GROUP BY d.road
