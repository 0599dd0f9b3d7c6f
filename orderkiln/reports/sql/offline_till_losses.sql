WITH different AS (
    SELECT min(row_id) AS row_id FROM (${present_feed}) WHERE order_id = 'ORD-00000000000' GROUP BY ${order_details}
)
SELECT year, country, count(*) FILTER (NOT is_copy) AS booked_orders,
       coalesce(sum(revenue_usd) FILTER (NOT is_copy), 0)::DECIMAL(20, 4) AS booked_revenue_usd,
       count(*) FILTER (is_copy) AS lost_orders,
       coalesce(sum(revenue_usd) FILTER (is_copy), 0)::DECIMAL(20, 4) AS lost_revenue_usd,
       CASE WHEN lost_revenue_usd + booked_revenue_usd > 0
            THEN lost_revenue_usd / (lost_revenue_usd + booked_revenue_usd) END AS lost_share
FROM (${cleaned_feed})
WHERE fault IS NULL AND (NOT is_copy OR row_id IN (SELECT row_id FROM different))
GROUP BY year, country
HAVING lost_orders > 0
