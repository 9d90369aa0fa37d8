-- uses: cleaned_urls
SELECT a.store_id, unbased_url AS landing_page_url,
       coalesce(sum(clicks), 0)::BIGINT AS ad_clicks,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS ad_cost,
       coalesce(sum(conversions), 0)::DECIMAL(28, 6) AS ad_conversions,
       coalesce(sum(conversion_value), 0)::DECIMAL(28, 6) AS ad_conversion_value
FROM ad_pages a
JOIN cleaned_urls u ON u.store_id = a.store_id AND raw_url IS NOT DISTINCT FROM a.landing_page_url
GROUP BY a.store_id, unbased_url
