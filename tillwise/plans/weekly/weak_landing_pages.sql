-- uses: landing_page_performance
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY ad_cost DESC, traffic DESC, url)::INT AS ord,
       landing_page_url,
       if(length(url) > 86, left(url, 83) || '...', url) AS page_label,
       if(length(url) > 86, left(url, 82) || '...', url) AS dashboard_label,
       traffic, ad_cost, add_to_cart, add_to_cart_rate, orders, revenue
FROM (SELECT *, landing_page_url AS url, if(ad_clicks > 0, ad_clicks, sessions) AS traffic
      FROM landing_page_performance)
WHERE diagnosis = 'high_click_low_add_to_cart'
QUALIFY ord <= 8
