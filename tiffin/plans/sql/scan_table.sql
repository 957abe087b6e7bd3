-- Every row and column of food_orders.
SELECT * FROM food_orders
