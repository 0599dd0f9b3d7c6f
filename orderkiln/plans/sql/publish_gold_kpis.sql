WITH silver AS (SELECT * FROM silver_orders)
${stacked_gold}
