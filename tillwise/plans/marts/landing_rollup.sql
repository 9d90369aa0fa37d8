-- uses: cleaned_urls
SELECT t.store_id, url AS landing_page_url,
       coalesce(sum(sessions), 0)::BIGINT AS sessions,
       coalesce(sum(engaged_sessions), 0)::BIGINT AS engaged_sessions,
       coalesce(sum(conversions), 0)::DECIMAL(28, 6) AS conversions,
       coalesce(sum(ecommerce_purchases), 0)::BIGINT AS orders,
       coalesce(sum(total_revenue), 0)::DECIMAL(28, 6) AS revenue
FROM landing_traffic t
JOIN cleaned_urls u ON u.store_id = t.store_id AND raw_url IS NOT DISTINCT FROM landing_page
GROUP BY t.store_id, url
