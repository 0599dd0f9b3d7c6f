WITH silver AS (${silver_upsert})
${stacked_gold}
