SELECT * FROM rfm_thresholds
