WITH typed AS (SELECT *, units_sold IS NULL AS units_missing FROM bronze_orders)
SELECT * FROM (${cleaned_rows})
