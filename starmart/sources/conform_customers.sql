-- The customer extract in its declared column order, with the omitted home_country filled with its default.
SELECT customer_id, first_name, last_name, email, phone, loyalty_tier, segment, home_zip, home_state,
       'US' AS home_country, signup_date
FROM customers
