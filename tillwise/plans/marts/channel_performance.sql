-- uses: traffic_by_channel, store_totals, ad_totals
SELECT *,
       coalesce(orders / nullif(if(sessions > 0, sessions, clicks), 0), 0) AS conversion_rate,
       coalesce(revenue / nullif(cost, 0), 0) AS roas,
       coalesce(cost / nullif(conversions, 0), 0) AS cpa
FROM (SELECT store_id, 'GA4' AS source, channel, sessions, engaged_sessions, 0 AS clicks, 0 AS cost,
             conversions, orders, revenue
      FROM traffic_by_channel
      UNION ALL
      SELECT store_id, 'Shopify', 'Store Orders', 0, 0, 0, 0, orders, orders, revenue
      FROM store_totals
      UNION ALL
      SELECT store_id, 'Google Ads', 'Paid Search', 0, 0, clicks, cost, conversions, conversions, revenue
      FROM ad_totals)
