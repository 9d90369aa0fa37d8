-- The measures of every row of the core feeds; those of the other feeds are null.
-- uses: conform_channel_traffic, organic_keywords
SELECT store_id, report_date, 'channel_traffic' AS feed, sessions FROM conform_channel_traffic
UNION ALL BY NAME
SELECT store_id, report_date, 'store_daily' AS feed,
       coalesce(total_sales, 0) AS revenue, coalesce(orders, 0) AS orders
FROM store_daily
UNION ALL BY NAME
SELECT store_id, report_date, 'ad_group_days' AS feed,
       coalesce(cost, 0) AS ad_spend, coalesce(clicks, 0) AS ad_clicks,
       coalesce(conversions, 0) AS ad_conversions, coalesce(conversion_value, 0) AS ad_value
FROM ad_group_days
UNION ALL BY NAME
SELECT store_id, report_date, 'organic_search' AS feed,
       coalesce(impressions, 0) AS seo_impressions, coalesce(clicks, 0) AS seo_clicks,
       coalesce(position, 0) AS position
FROM organic_keywords
