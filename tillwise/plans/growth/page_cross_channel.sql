-- uses: cleaned_urls
WITH activity AS (
    SELECT store_id, page AS raw_url, impressions AS seo_impressions, clicks AS seo_clicks FROM organic_search
    UNION ALL BY NAME
    SELECT store_id, landing_page AS raw_url, sessions FROM landing_traffic
    UNION ALL BY NAME
    SELECT store_id, landing_page_url AS raw_url, clicks AS ad_clicks, cost AS ad_cost FROM ad_pages
    UNION ALL BY NAME
    SELECT store_id, landing_site AS raw_url, 1 AS orders, total_price AS revenue FROM store_orders
)
SELECT a.store_id, split_part(url, '?', 1) AS page_url,
       coalesce(sum(a.seo_impressions), 0)::BIGINT AS seo_impressions,
       coalesce(sum(a.seo_clicks), 0)::BIGINT AS seo_clicks,
       coalesce(sum(a.sessions), 0)::BIGINT AS sessions,
       coalesce(sum(a.ad_clicks), 0)::BIGINT AS ad_clicks,
       coalesce(sum(a.ad_cost), 0)::DECIMAL(28, 6) AS ad_cost,
       count(a.orders) AS orders,
       coalesce(sum(a.revenue), 0)::DECIMAL(28, 6) AS revenue,
       coalesce(sum(a.revenue) / nullif(sum(a.ad_cost), 0), 0) AS page_roi
FROM activity a
JOIN cleaned_urls u ON u.store_id = a.store_id AND u.raw_url IS NOT DISTINCT FROM a.raw_url
GROUP BY ALL
