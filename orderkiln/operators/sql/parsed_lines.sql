-- Every non-empty CSV line with its file's header and the values bound by it.
WITH lines AS (
    SELECT line_id, file_name, regexp_replace(line_text, '\r\z', '') AS line,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
    FROM csv_lines
    WHERE line <> ''
),
texts AS (
    SELECT *, if(is_header, regexp_replace(line, '^\x{FEFF}', ''), line) || ',' AS text,
           '("(?:[^"]|"")*"|[^",][^,]*|),' AS field
    FROM lines
),
split AS (
    SELECT line_id, file_name, is_header,
           CASE WHEN text SIMILAR TO ('(?:' || field || ')*') THEN [
               if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(text, field, 1)
           ] END AS fields
    FROM texts
),
headed AS (
    SELECT *, first_value(fields) OVER (PARTITION BY file_name ORDER BY line_id) AS header FROM split
),
checked AS (
    SELECT *, NOT is_header AND coalesce(len(fields) > len(header), true) AS malformed,
           CASE WHEN NOT is_header AND NOT malformed
                THEN [CASE WHEN f NOT IN (${missing_tokens}) THEN f END FOR f IN fields] END AS v
    FROM headed
)
SELECT line_id, file_name, is_header, header, fields, malformed,
       v[list_position(header, 'order_id')] AS order_id,
       v[list_position(header, 'order_date')] AS order_date,
       v[list_position(header, 'brand')] AS brand,
       v[list_position(header, 'model_name')] AS model_name,
       v[list_position(header, 'category')] AS category,
       v[list_position(header, 'gender')] AS gender,
       v[list_position(header, 'size')] AS size,
       v[list_position(header, 'color')] AS color,
       v[list_position(header, 'base_price_usd')] AS base_price_usd,
       v[list_position(header, 'discount_percent')] AS discount_percent,
       v[list_position(header, 'final_price_usd')] AS final_price_usd,
       v[list_position(header, 'units_sold')] AS units_sold,
       v[list_position(header, 'revenue_usd')] AS revenue_usd,
       v[list_position(header, 'payment_method')] AS payment_method,
       v[list_position(header, 'sales_channel')] AS sales_channel,
       v[list_position(header, 'country')] AS country,
       v[list_position(header, 'customer_income_level')] AS customer_income_level,
       v[list_position(header, 'customer_rating')] AS customer_rating
FROM checked
