-- uses: landing_rollup, funnel_pivot, ad_landing_rollup
WITH pages AS (
    SELECT store_id, landing_page_url,
           coalesce(sessions, 0) AS sessions, coalesce(engaged_sessions, 0) AS engaged_sessions,
           coalesce(conversions, 0) AS conversions, coalesce(orders, 0) AS orders,
           coalesce(revenue, 0) AS revenue, coalesce(add_to_cart, 0) AS add_to_cart,
           coalesce(begin_checkout, 0) AS begin_checkout, coalesce(ad_clicks, 0) AS ad_clicks,
           coalesce(ad_cost, 0) AS ad_cost, coalesce(ad_conversions, 0) AS ad_conversions,
           coalesce(ad_conversion_value, 0) AS ad_conversion_value,
           if(ad_clicks > 0, ad_clicks, coalesce(sessions, 0)) AS traffic
    FROM landing_rollup
    LEFT JOIN funnel_pivot USING (store_id, landing_page_url)
    FULL JOIN ad_landing_rollup USING (store_id, landing_page_url)
)
SELECT * EXCLUDE (traffic),
       coalesce(orders / nullif(sessions, 0), 0) AS conversion_rate,
       coalesce(add_to_cart / nullif(traffic, 0), 0) AS add_to_cart_rate,
       coalesce(begin_checkout / nullif(traffic, 0), 0) AS begin_checkout_rate,
       coalesce(begin_checkout / nullif(add_to_cart, 0), 0) AS cart_to_checkout_rate,
       if(traffic >= 100 AND add_to_cart_rate < 0.02, 'high_click_low_add_to_cart', '') AS diagnosis
FROM pages
