WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, to_json([${order_details}]) AS content
    FROM (${present_feed})
    WHERE order_id <> 'ORD-00000000000' AND order_date IS NOT NULL AND model_name IS NOT NULL
),
links AS (
    SELECT a.order_id, b.order_id AS other FROM contents AS a JOIN contents AS b USING (content)
    WHERE a.order_id <> b.order_id
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.order_id, links.other FROM reach JOIN links ON reach.other = links.order_id
)
SELECT order_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY order_id
