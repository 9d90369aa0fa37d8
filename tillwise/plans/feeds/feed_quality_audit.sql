-- uses: conform_channel_traffic, organic_keywords
WITH flaws AS (
    SELECT store_id, 'channel_traffic' AS feed, report_date,
           unreadable > (report_date IS NULL)::INT AS incomplete
    FROM conform_channel_traffic
    UNION ALL
    SELECT store_id, 'store_daily', report_date, orders + total_sales IS NULL FROM store_daily
    UNION ALL
    SELECT store_id, 'ad_group_days', report_date,
           impressions + clicks + cost + conversions + conversion_value IS NULL
    FROM ad_group_days
    UNION ALL
    SELECT store_id, 'organic_search', report_date, clicks + impressions + ctr + position IS NULL
    FROM organic_keywords
), repeats AS (
    SELECT store_id, 'channel_traffic' AS feed, count(*) - count(DISTINCT t) AS repeated_rows,
           count(*) - count(DISTINCT (report_date, channel)) AS repeated_keys
    FROM channel_traffic t GROUP BY store_id
    UNION ALL
    SELECT store_id, 'store_daily', count(*) - count(DISTINCT t),
           count(*) - count(DISTINCT (store_id, report_date))
    FROM store_daily t GROUP BY store_id
    UNION ALL
    SELECT store_id, 'ad_group_days', count(*) - count(DISTINCT t),
           count(*) - count(DISTINCT (report_date, campaign_id, ad_group_id))
    FROM ad_group_days t GROUP BY store_id
    UNION ALL
    SELECT store_id, 'organic_search', count(*) - count(DISTINCT t),
           count(*) - count(DISTINCT (report_date, page, query, country, device))
    FROM organic_search t GROUP BY store_id
)
SELECT store_id, feed, count(*) AS row_count,
       count(*) - count(report_date) AS undated_rows,
       count(*) FILTER (WHERE incomplete) AS incomplete_rows,
       repeated_rows, repeated_keys
FROM flaws JOIN repeats USING (store_id, feed)
GROUP BY store_id, feed, repeated_rows, repeated_keys
