-- Mean tread per model and month of year, and its ratio to the model's reading-weighted mean.
WITH r AS (SELECT DISTINCT * FROM tire_telemetry),
k AS (
  SELECT p.model_name, p.category, CAST(month(r.reading_ts) AS INTEGER) AS month_of_year,
         CAST(r.tread_depth_32nds AS DOUBLE) AS t
  FROM r JOIN products p ON r.product_id = p.product_id WHERE r.tread_depth_32nds IS NOT NULL
),
m AS (SELECT model_name, category, month_of_year, count(*) AS readings, sum(t) AS s FROM k GROUP BY 1, 2, 3),
o AS (SELECT model_name, category, sum(s) / sum(readings) AS overall FROM m GROUP BY 1, 2)
SELECT m.model_name, m.category, m.month_of_year, m.readings, m.s / m.readings AS avg_tread,
       CASE WHEN o.overall = 0 THEN NULL ELSE (m.s / m.readings) / o.overall END AS seasonal_index
FROM m JOIN o ON m.model_name IS NOT DISTINCT FROM o.model_name AND m.category IS NOT DISTINCT FROM o.category
