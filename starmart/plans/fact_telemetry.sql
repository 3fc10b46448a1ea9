-- Distinct tire readings with their calendar date; ingest time dropped.
SELECT DISTINCT telemetry_id, customer_id, product_id, reading_ts, CAST(reading_ts AS DATE) AS reading_date,
       miles, avg_speed_mph, ambient_temp_f, road_condition, tread_depth_32nds, tire_pressure_psi, location
FROM tire_telemetry
