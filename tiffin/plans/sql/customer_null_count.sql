-- Customers without a registration date.
SELECT count(*) AS null_rows FROM customers WHERE reg_date IS NULL
