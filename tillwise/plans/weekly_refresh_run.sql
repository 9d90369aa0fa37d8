-- uses: acquisition_gate, core_measures, fetched_days
-- uses: ingest_web_analytics, ingest_organic_search, ingest_ads, ingest_orders
WITH fetched AS (
    SELECT store_id, feed, report_date, sessions FROM ingest_web_analytics WHERE feed = 'channel_traffic'
    UNION ALL BY NAME
    SELECT store_id, 'organic_search' AS feed, report_date, clicks AS seo_clicks FROM ingest_organic_search
    UNION ALL BY NAME
    SELECT store_id, feed, report_date, cost AS ad_spend FROM ingest_ads WHERE feed = 'ad_group_days'
    UNION ALL BY NAME
    SELECT store_id, 'store_daily' AS feed, order_date AS report_date, total_price AS revenue,
           (order_name IS NOT NULL)::INT AS orders
    FROM ingest_orders
    UNION ALL BY NAME
    SELECT store_id, 'store_daily' AS feed, report_date, 0 AS revenue, 0 AS orders
    FROM fetched_days WHERE feed = 'store_orders'
), replaced AS (
    SELECT store_id, if(feed = 'store_orders', 'store_daily', feed) AS feed, report_date FROM fetched_days
), refreshed AS (
    FROM core_measures ANTI JOIN replaced USING (store_id, feed, report_date)
    UNION ALL BY NAME
    FROM fetched SEMI JOIN replaced USING (store_id, feed, report_date)
), ends AS (
    SELECT store_id, max(report_date) AS current_end
    FROM (SELECT store_id, report_date
          FROM refreshed SEMI JOIN (FROM acquisition_gate WHERE store_passed) USING (store_id)
          WHERE report_date <= '2025-10-01'
          GROUP BY store_id, report_date
          HAVING count(DISTINCT feed) = 4
          QUALIFY count(*) OVER (PARTITION BY store_id ORDER BY report_date RANGE INTERVAL 13 DAY PRECEDING) = 14)
    GROUP BY store_id
), figures AS (
    SELECT store_id, current_end,
           sum(revenue) FILTER (age < 7)::DECIMAL(28, 6) AS revenue,
           sum(revenue) FILTER (age >= 7)::DECIMAL(28, 6) AS previous_revenue,
           sum(orders) FILTER (age < 7)::BIGINT AS orders,
           sum(sessions) FILTER (age < 7)::BIGINT AS sessions,
           sum(ad_spend) FILTER (age < 7)::DECIMAL(28, 6) AS ad_spend,
           sum(seo_clicks) FILTER (age < 7)::BIGINT AS seo_clicks
    FROM (SELECT *, current_end - report_date AS age FROM refreshed JOIN ends USING (store_id))
    WHERE age BETWEEN 0 AND 13
    GROUP BY store_id, current_end
)
SELECT store_id,
       CASE WHEN NOT store_passed THEN 'blocked' WHEN current_end IS NULL THEN 'no_window'
            ELSE 'published' END AS status,
       figures.* EXCLUDE (store_id)
FROM (SELECT DISTINCT store_id, store_passed FROM acquisition_gate) LEFT JOIN figures USING (store_id)
