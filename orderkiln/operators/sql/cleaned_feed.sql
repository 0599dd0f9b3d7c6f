WITH typed AS (${typed_feed})
SELECT * FROM (${cleaned_rows})
