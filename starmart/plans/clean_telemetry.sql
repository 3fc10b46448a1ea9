-- Distinct readings with known road conditions spelled alike and sensor glitches blanked.
WITH r AS (
  SELECT DISTINCT * EXCLUDE (ingest_ts),
    CASE lower(trim(road_condition, ' ')) WHEN 'dry' THEN 'Dry' WHEN 'wet' THEN 'Wet' WHEN 'snow' THEN 'Snow' WHEN 'ice' THEN 'Ice'
      WHEN 'off-road' THEN 'Off-road' ELSE road_condition END AS road,
    nullif(tread_depth_32nds, 99.99) AS tread, nullif(tire_pressure_psi, 0.00) AS pressure
  FROM tire_telemetry)
SELECT telemetry_id, customer_id, product_id, reading_ts, miles, avg_speed_mph, ambient_temp_f, road AS road_condition,
  tread AS tread_depth_32nds, pressure AS tire_pressure_psi, location,
  road IS DISTINCT FROM road_condition OR tread IS DISTINCT FROM tread_depth_32nds OR pressure IS DISTINCT FROM tire_pressure_psi AS is_repaired
FROM r
