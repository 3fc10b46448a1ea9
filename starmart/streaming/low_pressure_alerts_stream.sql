-- One alert per distinct reading with pressure below 28.00.
SELECT DISTINCT telemetry_id, customer_id, product_id, location, reading_ts, tire_pressure_psi
FROM tire_telemetry WHERE tire_pressure_psi < 28.00
