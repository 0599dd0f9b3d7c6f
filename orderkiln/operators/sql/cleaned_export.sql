-- The rows of `raw` that reach bronze, judged and priced.
WITH parsed AS (${typed_rows}), typed AS (${loaded_rows})
SELECT * FROM (${cleaned_rows})
