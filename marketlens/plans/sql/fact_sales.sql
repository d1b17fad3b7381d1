SELECT * EXCLUDE (gross, disc, net, cost, profit) FROM fact_sales
