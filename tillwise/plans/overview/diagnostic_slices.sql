-- uses: channel_performance, landing_page_performance, ads_diagnosis, search_opportunities
WITH candidates AS (
    SELECT store_id, 'channels' AS section, 20 AS wanted, channel AS item, source AS detail,
           revenue AS first_measure, sessions::DECIMAL(28, 6) AS second_measure, clicks AS third_measure
    FROM channel_performance
    UNION ALL
    SELECT store_id, diagnosis, 10, campaign_name, ad_group_name, cost, clicks, 0
    FROM ads_diagnosis WHERE diagnosis = 'high_spend_low_conversion'
    UNION ALL
    SELECT store_id, diagnosis, 10, landing_page_url, NULL, ad_clicks, sessions, revenue
    FROM landing_page_performance WHERE diagnosis = 'high_click_low_add_to_cart'
    UNION ALL
    SELECT store_id, opportunity_type, 15, query, page, impressions, clicks, 0 FROM search_opportunities
)
SELECT store_id, section,
       row_number() OVER (PARTITION BY store_id, section
                          ORDER BY first_measure DESC, second_measure DESC, third_measure DESC,
                                   item, detail)::INT AS ord,
       item, detail, first_measure, second_measure
FROM candidates
QUALIFY ord <= wanted
