SELECT * FROM landed_products
