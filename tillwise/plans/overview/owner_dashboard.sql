-- uses: overall_summary, top_channels, top_ad_spend, weak_landing_pages, top_seo_queries
SELECT store_id, revenue, orders, sessions, conversion_rate AS store_cvr, aov, ad_spend AS ads_spend,
       ad_value AS ads_value, roas AS ads_roas, ad_conversions AS ads_events, cpa AS ads_cpa,
       (SELECT count(*) FROM top_channels t WHERE t.store_id = s.store_id) AS channel_rows,
       (SELECT count(*) FROM top_ad_spend t WHERE t.store_id = s.store_id) AS ad_rows,
       (SELECT count(*) FROM weak_landing_pages t WHERE t.store_id = s.store_id) AS weak_page_rows,
       (SELECT count(*) FROM top_seo_queries t WHERE t.store_id = s.store_id) AS seo_rows,
       (SELECT count(*) FROM store_orders t WHERE t.store_id = s.store_id) AS order_rows
FROM overall_summary s
