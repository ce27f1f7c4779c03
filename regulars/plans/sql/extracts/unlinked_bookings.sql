SELECT booking_code, customer_id IS NOT NULL AS has_customer, brand IS NOT NULL AS has_brand
FROM priced WHERE customer_id IS NULL OR brand IS NULL
