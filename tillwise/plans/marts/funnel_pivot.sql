-- uses: cleaned_urls, landing_rollup
SELECT p.*, coalesce(begin_checkout / nullif(add_to_cart, 0), 0) AS cart_to_checkout_rate,
       sessions IS NOT NULL AS has_traffic
FROM (SELECT e.store_id, url AS landing_page_url,
             coalesce(sum(event_count) FILTER (event_name = 'add_to_cart'), 0)::BIGINT AS add_to_cart,
             coalesce(sum(event_count) FILTER (event_name = 'begin_checkout'), 0)::BIGINT AS begin_checkout
      FROM funnel_events e
      JOIN cleaned_urls u ON u.store_id = e.store_id AND raw_url IS NOT DISTINCT FROM landing_page
      WHERE event_name IN ('add_to_cart', 'begin_checkout')
      GROUP BY e.store_id, url) p
LEFT JOIN landing_rollup USING (store_id, landing_page_url)
