-- uses: row_dates
SELECT store_id, feed, min(report_date) AS first_date, max(report_date) AS last_date,
       count(DISTINCT report_date) AS covered_days,
       coalesce(last_date - first_date + 1 - covered_days, 0) AS missing_days,
       covered_days > 0 AS usable
FROM (SELECT store_id, unnest(['channel_traffic', 'store_daily', 'ad_group_days', 'organic_search']) AS feed
      FROM (SELECT DISTINCT store_id FROM row_dates WHERE is_core))
LEFT JOIN row_dates USING (store_id, feed)
GROUP BY store_id, feed
