WITH feed AS (SELECT *, dense_rank() OVER (ORDER BY year(arrived_at)) AS batch FROM (${cleaned_feed})),
last AS (SELECT coalesce(max(batch), 0) + 1 AS batch FROM feed),
copies AS (
    SELECT 0 AS batch, * FROM silver_orders
    UNION ALL BY NAME
    (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY batch, order_id ORDER BY row_id) = 1 AND fault IS NULL)
    UNION ALL BY NAME
    SELECT * FROM (${silver_from_bronze}), last
),
versions AS (
    SELECT number::INT AS version_number, if(number > batch, batch - 1, number) AS included
    FROM (SELECT batch, unnest(range(batch + 2)) AS number FROM last)
)
SELECT version_number, gold.*
FROM versions, LATERAL (
    WITH silver AS (
        SELECT * FROM copies WHERE batch <= included QUALIFY batch = max(batch) OVER (PARTITION BY order_id)
    )
    ${stacked_gold}
) AS gold
