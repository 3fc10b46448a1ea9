-- Kaplan-Meier estimate per model and category as of 2025-01-01.
WITH t AS (
  SELECT p.model_name, p.category, coalesce(m.removed_on <= DATE '2025-01-01', false) AS gone,
    CASE WHEN m.removed_on <= DATE '2025-01-01' THEN m.removed_on ELSE DATE '2025-01-01' END - m.mounted_on AS age
  FROM tire_mounts m JOIN products p ON p.product_id = m.product_id),
ages AS (SELECT model_name, category, age, count(*) AS removed FROM t WHERE gone AND age >= 0 GROUP BY ALL),
risk AS (
  SELECT a.model_name, a.category, a.age, a.removed, count(*) AS at_risk FROM ages a JOIN t
  ON t.model_name IS NOT DISTINCT FROM a.model_name AND t.category IS NOT DISTINCT FROM a.category AND t.age >= a.age GROUP BY ALL)
SELECT model_name, category, CAST(age AS INT) AS age_days, at_risk, removed,
  product(1 - removed / at_risk) OVER (PARTITION BY model_name, category ORDER BY age) AS survival
FROM risk
