-- uses: dated_orders, conform_channel_traffic
SELECT *, (order_revenue - shop_revenue)::DECIMAL(28, 6) AS order_gap,
       (analytics_revenue - shop_revenue)::DECIMAL(28, 6) AS analytics_gap,
       (ad_value - shop_revenue)::DECIMAL(28, 6) AS ad_gap,
       CASE WHEN order_gap IS NULL OR analytics_gap IS NULL OR ad_gap IS NULL THEN 'incomplete'
            WHEN abs(order_gap) > 1 OR abs(analytics_gap) > 1 OR abs(ad_gap) > 1 THEN 'watch'
            ELSE 'pass' END AS status
FROM (SELECT store_id, report_date, coalesce(sum(total_sales), 0)::DECIMAL(28, 6) AS shop_revenue
      FROM store_daily GROUP BY ALL)
FULL JOIN (SELECT store_id, order_date AS report_date,
                  coalesce(sum(total_price), 0)::DECIMAL(28, 6) AS order_revenue
           FROM dated_orders GROUP BY ALL) USING (store_id, report_date)
FULL JOIN (SELECT store_id, report_date, sum(total_revenue)::DECIMAL(28, 6) AS analytics_revenue
           FROM conform_channel_traffic GROUP BY ALL) USING (store_id, report_date)
FULL JOIN (SELECT store_id, report_date, coalesce(sum(conversion_value), 0)::DECIMAL(28, 6) AS ad_value
           FROM ad_group_days GROUP BY ALL) USING (store_id, report_date)
WHERE report_date IS NOT NULL
