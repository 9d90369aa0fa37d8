-- uses: landing_page_performance
SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY orders, add_to_cart_rate, traffic DESC, url)::INT AS ord,
       landing_page_url, if(length(url) > 72, left(url, 69) || '...', url) AS page_label,
       traffic, add_to_cart_rate, orders,
       CASE WHEN orders <= 0 AND add_to_cart_rate < 0.01 THEN 'fix_first_screen'
            WHEN url ILIKE '%collections%' THEN 'improve_collection'
            WHEN url ILIKE '%products%' THEN 'improve_product'
            WHEN site_base_url <> '' AND lower(rtrim(url, '/')) = lower(rtrim(site_base_url, '/'))
                THEN 'clarify_home'
            ELSE 'check_intent' END AS action
FROM (SELECT *, landing_page_url AS url, if(ad_clicks > 0, ad_clicks, sessions) AS traffic
      FROM landing_page_performance)
LEFT JOIN stores USING (store_id)
WHERE traffic > 0
QUALIFY ord <= 8
