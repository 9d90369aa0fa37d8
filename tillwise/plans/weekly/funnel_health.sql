-- uses: week_pairs, funnel_event_totals, landing_page_performance
WITH stages AS (
    SELECT store_id, 5 AS step, 'ad_clicks' AS stage, c.ad_clicks AS current_value,
           p.ad_clicks AS previous_value, coalesce(c.ad_conversions / nullif(c.ad_clicks, 0), 0) AS rate,
           c.ad_conversions AS current_conversions, p.ad_conversions AS previous_conversions
    FROM week_pairs
    UNION ALL
    SELECT store_id, 4, 'orders', c.orders, p.orders, c.conversion_rate, NULL, NULL FROM week_pairs
    UNION ALL
    SELECT store_id, 3, 'begin_checkout', begin_checkout, previous_begin_checkout,
           coalesce(begin_checkout / nullif(add_to_cart, 0), 0), NULL, NULL
    FROM funnel_event_totals
    UNION ALL
    SELECT store_id, 2, 'add_to_cart', add_to_cart, previous_add_to_cart,
           coalesce(add_to_cart / nullif(c.sessions, 0), 0), NULL, NULL
    FROM funnel_event_totals JOIN week_pairs USING (store_id)
    UNION ALL
    SELECT store_id, 2, 'landing_add_to_cart', coalesce(sum(add_to_cart), 0)::BIGINT, NULL,
           coalesce(sum(add_to_cart) / nullif(sum(sessions), 0), 0), NULL, NULL
    FROM (SELECT store_id FROM week_pairs EXCEPT SELECT store_id FROM funnel_event_totals)
    LEFT JOIN landing_page_performance USING (store_id)
    GROUP BY store_id
    UNION ALL
    SELECT store_id, 1, 'sessions', c.sessions, p.sessions, NULL, NULL, NULL FROM week_pairs
)
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY step)::INT AS ord,
       * EXCLUDE (store_id, step)
FROM stages
