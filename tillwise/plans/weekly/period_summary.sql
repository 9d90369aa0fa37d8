-- uses: core_measures, week_days
SELECT store_id, period, min(report_date) AS start_date, max(report_date) AS end_date,
       sum(m.revenue)::DECIMAL(28, 6) AS revenue,
       sum(m.orders)::BIGINT AS orders,
       sum(m.sessions)::BIGINT AS sessions,
       coalesce(sum(m.orders) / nullif(sum(m.sessions), 0), 0) AS conversion_rate,
       coalesce(sum(m.revenue) / nullif(sum(m.orders), 0), 0) AS aov,
       sum(m.ad_spend)::DECIMAL(28, 6) AS ad_spend,
       coalesce(sum(m.revenue) / nullif(sum(m.ad_spend), 0), 0) AS site_roi,
       sum(m.ad_clicks)::BIGINT AS ad_clicks,
       sum(m.ad_conversions)::DECIMAL(28, 6) AS ad_conversions,
       sum(m.ad_value)::DECIMAL(28, 6) AS ad_value,
       coalesce(sum(m.ad_value) / nullif(sum(m.ad_spend), 0), 0) AS roas,
       coalesce(sum(m.ad_spend) / nullif(sum(m.ad_conversions), 0), 0) AS cpa,
       sum(m.seo_impressions)::BIGINT AS seo_impressions,
       sum(m.seo_clicks)::BIGINT AS seo_clicks,
       coalesce(sum(m.seo_clicks) / nullif(sum(m.seo_impressions), 0), 0) AS seo_ctr,
       coalesce(sum(position * m.seo_impressions) / nullif(sum(m.seo_impressions), 0), 0) AS seo_position
FROM core_measures m JOIN week_days USING (store_id, report_date)
GROUP BY store_id, period
