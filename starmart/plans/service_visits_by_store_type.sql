-- Service visits and distinct serviced customers by store type and service type.
SELECT s.store_type, e.service_type, count(*) AS visits, count(DISTINCT e.customer_id) AS customers
FROM service_events e LEFT JOIN stores s ON e.store_id = s.store_id GROUP BY 1, 2
