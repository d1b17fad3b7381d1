SELECT * EXCLUDE (clv_exact) FROM dim_customer_segments
