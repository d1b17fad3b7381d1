SELECT * FROM customer_metrics
