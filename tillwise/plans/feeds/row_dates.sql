-- The store, feed and day of every row of the dated feeds.
-- uses: conform_channel_traffic, dated_events, dated_orders
SELECT store_id, 'channel_traffic' AS feed, true AS is_core, report_date FROM conform_channel_traffic
UNION ALL SELECT store_id, 'store_daily', true, report_date FROM store_daily
UNION ALL SELECT store_id, 'ad_group_days', true, report_date FROM ad_group_days
UNION ALL SELECT store_id, 'organic_search', true, report_date FROM organic_search
UNION ALL SELECT store_id, 'funnel_events', false, report_date FROM dated_events
UNION ALL SELECT store_id, 'ad_terms', false, report_date FROM ad_terms
UNION ALL SELECT store_id, 'ad_pages', false, report_date FROM ad_pages
UNION ALL SELECT store_id, 'store_orders', false, order_date FROM dated_orders
