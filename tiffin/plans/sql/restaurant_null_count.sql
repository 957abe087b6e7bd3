-- Restaurants missing a name, city or opening hours.
SELECT count(*) AS null_rows FROM restaurants
WHERE restaurant_name IS NULL OR city IS NULL OR opening_hours IS NULL
