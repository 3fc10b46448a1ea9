-- One row per distinct reading, all twelve stored columns.
SELECT DISTINCT * FROM tire_telemetry
