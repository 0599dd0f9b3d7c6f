WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (${present_feed}) UNPIVOT (value FOR column_name IN (order_id, ${order_details}))
    GROUP BY ALL
)
SELECT column_name, ((SELECT count(*) FROM order_feed) - coalesce(sum(n), 0))::BIGINT AS missing_count,
       coalesce(sum(n), 0)::BIGINT AS present_count, count(value) AS distinct_count,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM (SELECT unnest(${source_column_names}) AS column_name) LEFT JOIN counts USING (column_name)
GROUP BY column_name
