SELECT * FROM landed_customers
