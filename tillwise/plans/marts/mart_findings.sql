-- The mart, finding and cost of every mart row.
-- uses: channel_performance, landing_page_performance, ads_diagnosis, search_opportunities
SELECT store_id, 'channel_performance' AS mart, '' AS finding, cost FROM channel_performance
UNION ALL SELECT store_id, 'landing_page_performance', diagnosis, ad_cost FROM landing_page_performance
UNION ALL SELECT store_id, 'ads_diagnosis', diagnosis, cost FROM ads_diagnosis
UNION ALL SELECT store_id, 'search_opportunities', opportunity_type, cost FROM search_opportunities
